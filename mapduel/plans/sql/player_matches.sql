-- Per player, the newest 100 matches listing them, in four statuses.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetched_for DESC) AS rn FROM match_feed)
  WHERE rn = 1 AND discipline_id = 1
), m AS (
  SELECT *, CASE WHEN regexp_full_match(substr(start_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(substr(start_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS start
  FROM d
), t AS (
  SELECT id, start, unnest(list_distinct(list_filter(player_ids, lambda x: x IS NOT NULL))) AS player_id
  FROM m WHERE status IN ('upcoming', 'current', 'finished', 'defwin')
)
SELECT player_id, pos, id AS match_id, start FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY player_id ORDER BY start DESC NULLS LAST, id DESC) AS INTEGER) AS pos FROM t
) WHERE pos <= 100
