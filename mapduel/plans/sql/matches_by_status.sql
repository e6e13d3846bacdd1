-- Per status, the first 100 current or finished matches by tier, then newest start.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetched_for DESC) AS rn FROM match_feed)
  WHERE rn = 1 AND discipline_id = 1
), m AS (
  SELECT *, CASE WHEN regexp_full_match(substr(start_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(substr(start_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS start
  FROM d
)
SELECT status, pos, id, slug, tier_rank, start FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY status ORDER BY tier_rank ASC NULLS LAST, start DESC NULLS LAST, id ASC) AS INTEGER) AS pos
  FROM m WHERE status IN ('current', 'finished')
) WHERE pos <= 100
