-- Rows, distinct matches, teams and maps, first and last date and the span.
WITH {{contests}}
SELECT count(*) AS rows, count(DISTINCT match_id) AS matches,
       (SELECT count(DISTINCT t) FROM (SELECT team_A AS t FROM contests UNION ALL SELECT team_B FROM contests)) AS teams,
       count(DISTINCT map) AS maps, min(date) AS first_date, max(date) AS last_date,
       CAST(date_diff('day', min(date), max(date)) AS INTEGER) AS span_days
FROM contests
