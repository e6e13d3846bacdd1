-- Ordered status and date rules deciding whether each delivery is finished at 2027-01-01 12:00.
WITH d AS (
  SELECT id, fetched_at, series, tournament,
         CASE WHEN regexp_full_match(split_part(series.end_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(split_part(series.end_date, 'T', 1), '%Y-%m-%d') END AS s_end,
         CASE WHEN regexp_full_match(split_part(tournament.end_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(split_part(tournament.end_date, 'T', 1), '%Y-%m-%d') END AS t_end,
         CASE WHEN regexp_full_match(split_part(start_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(split_part(start_date, 'T', 1), '%Y-%m-%d') AS DATE) END AS st
  FROM match_feed
)
SELECT id, fetched_at,
       CASE
         WHEN series IS NOT NULL AND lower(coalesce(series.status, '')) IN ('finished', 'completed', 'ended') THEN true
         WHEN series IS NOT NULL AND s_end IS NOT NULL THEN s_end < TIMESTAMP '2027-01-01 12:00:00'
         WHEN tournament IS NOT NULL AND lower(coalesce(tournament.status, '')) IN ('finished', 'completed', 'ended') THEN true
         WHEN tournament IS NOT NULL AND t_end IS NOT NULL THEN t_end < TIMESTAMP '2027-01-01 12:00:00'
         WHEN st IS NOT NULL THEN date_diff('day', st, DATE '2027-01-01') > 7
         ELSE false
       END AS finished
FROM d
