-- Deliveries whose start day (read strictly) is within the 180 days before 2027-01-01 12:00.
WITH d AS (
  SELECT id, fetched_at, start_date,
         CASE WHEN regexp_full_match(split_part(start_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(split_part(start_date, 'T', 1), '%Y-%m-%d') AS DATE) END AS day
  FROM match_feed
)
SELECT id, fetched_at, start_date, day FROM d
WHERE day IS NOT NULL AND CAST(day AS TIMESTAMP) >= TIMESTAMP '2027-01-01 12:00:00' - INTERVAL 180 DAY
