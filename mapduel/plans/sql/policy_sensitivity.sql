-- Policy value for every margin and minimum test count of the routing rule.
WITH u AS (
  SELECT match_id, map_number, map, model, CAST(winner_is_A AS DOUBLE) AS y,
         least(greatest(pred_prob_A, 1e-12), 1 - 1e-12) AS p
  FROM predictions
  WHERE split_row = 'test' AND winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL
    AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
), pairs AS (
  SELECT g.map, -(g.y * ln(g.p) + (1 - g.y) * ln(1 - g.p)) AS gl, -(s.y * ln(s.p) + (1 - s.y) * ln(1 - s.p)) AS sl
  FROM u g JOIN u s ON g.match_id = s.match_id AND g.map_number = s.map_number
  WHERE g.model = 'logreg_calibrated' AND s.model = 'lightgbm_calibrated'
), m AS (
  SELECT map, count(*) AS test_count, avg(gl) AS gl, avg(sl) AS sl FROM pairs GROUP BY map
), grid AS (
  SELECT * FROM (VALUES (0.0), (0.01), (0.02)) a(margin), (VALUES (0), (20), (30)) b(min_count)
), cells AS (
  SELECT grid.margin, grid.min_count, m.*, (m.sl + grid.margin < m.gl AND m.test_count >= grid.min_count) AS routed
  FROM m, grid
)
SELECT CAST(margin AS DOUBLE) AS margin, CAST(min_count AS INTEGER) AS min_count,
       sum(gl * test_count) / sum(test_count) AS global_loss,
       sum(CASE WHEN routed THEN sl ELSE gl END * test_count) / sum(test_count) AS routed_loss,
       (sum(gl * test_count) / sum(test_count) - sum(CASE WHEN routed THEN sl ELSE gl END * test_count) / sum(test_count))
         / (sum(gl * test_count) / sum(test_count)) AS rel_gain,
       count(*) FILTER (WHERE routed) AS maps_routed
FROM cells GROUP BY margin, min_count
