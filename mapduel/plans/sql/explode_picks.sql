-- One row per pick or decider of each match's first delivery.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetched_for) AS rn FROM match_feed) WHERE rn = 1
), e AS (SELECT id, unnest(match_maps) AS v FROM d)
SELECT id AS match_id, CAST(v."order" AS INTEGER) AS veto_order, v.choice_type, v.team_id,
       v.maps.name AS map_name, v.maps.map_name AS map_slug
FROM e WHERE v.choice_type IN (1, 3)
