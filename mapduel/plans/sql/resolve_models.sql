-- Serving model and threshold per map of the registry.
WITH maps AS (SELECT DISTINCT map FROM models WHERE map IS NOT NULL),
spec AS (
  SELECT map, model_id, threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY map ORDER BY CASE variant WHEN 'focal_calibrated' THEN 0 ELSE 1 END, model_id) AS rn
    FROM models WHERE scope = 'per_map' AND variant IN ('focal_calibrated', 'calibrated')
  ) WHERE rn = 1
),
global_raw AS (SELECT min(model_id) AS model_id FROM models WHERE scope = 'global' AND variant = 'raw'),
th AS (SELECT map, any_value(threshold) FILTER (WHERE threshold IS NOT NULL) AS threshold
       FROM models WHERE scope = 'global' AND variant = 'threshold' AND map IS NOT NULL GROUP BY map)
SELECT maps.map, coalesce(spec.model_id, global_raw.model_id) AS model_id, coalesce(spec.threshold, th.threshold, 0.5) AS threshold
FROM maps LEFT JOIN spec ON maps.map = spec.map LEFT JOIN th ON maps.map = th.map, global_raw
