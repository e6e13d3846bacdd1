-- Mean clipped log-loss per (model, split).
WITH u AS (
  SELECT model, split_row, CAST(winner_is_A AS DOUBLE) AS y, least(greatest(pred_prob_A, 1e-12), 1 - 1e-12) AS p
  FROM predictions
  WHERE winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
)
SELECT model, split_row, count(*) AS n, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss
FROM u GROUP BY model, split_row
