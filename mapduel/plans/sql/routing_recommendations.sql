-- Per map: global against specialist test log-loss on paired rows, and the recommendation.
WITH u AS (
  SELECT match_id, map_number, map, model, CAST(winner_is_A AS DOUBLE) AS y,
         least(greatest(pred_prob_A, 1e-12), 1 - 1e-12) AS p
  FROM predictions
  WHERE split_row = 'test' AND winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL
    AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
), pairs AS (
  SELECT g.map,
         -(g.y * ln(g.p) + (1 - g.y) * ln(1 - g.p)) AS gl,
         -(s.y * ln(s.p) + (1 - s.y) * ln(1 - s.p)) AS sl
  FROM u g JOIN u s ON g.match_id = s.match_id AND g.map_number = s.map_number
  WHERE g.model = 'logreg_calibrated' AND s.model = 'lightgbm_calibrated'
), m AS (
  SELECT map, count(*) AS test_count, avg(gl) AS global_logloss, avg(sl) AS per_map_logloss FROM pairs GROUP BY map
)
SELECT map, test_count, global_logloss, per_map_logloss, global_logloss - per_map_logloss AS delta,
       CASE WHEN global_logloss <> 0 THEN (global_logloss - per_map_logloss) / global_logloss END AS pct_improvement,
       CASE WHEN per_map_logloss + 0.0 < global_logloss AND test_count >= 0 THEN 'per_map' ELSE 'global' END AS recommendation
FROM m
