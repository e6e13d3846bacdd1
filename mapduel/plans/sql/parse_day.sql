-- Calendar day of every distinct start-date text (null when it does not read).
SELECT start_date,
       CASE WHEN regexp_full_match(split_part(start_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(split_part(start_date, 'T', 1), '%Y-%m-%d') AS DATE) END AS day
FROM (SELECT DISTINCT start_date FROM match_feed WHERE start_date IS NOT NULL)
