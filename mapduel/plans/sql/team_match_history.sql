-- Per team, its newest 50 finished matches started strictly inside the 180 days before 2027-01-01 12:00.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetched_for DESC) AS rn FROM match_feed)
  WHERE rn = 1 AND discipline_id = 1
), m AS (
  SELECT *, CASE WHEN regexp_full_match(substr(start_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(substr(start_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS start
  FROM d
), t AS (
  SELECT id, start, unnest(list_distinct(list_filter([team1.id, team2.id], lambda x: x IS NOT NULL))) AS team_id
  FROM m WHERE status = 'finished'
    AND start > TIMESTAMP '2027-01-01 12:00:00' - INTERVAL 180 DAY AND start < TIMESTAMP '2027-01-01 12:00:00'
)
SELECT team_id, pos, id AS match_id, start FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY team_id ORDER BY start DESC, id DESC) AS INTEGER) AS pos FROM t
) WHERE pos <= 50
