-- tn, fp, fn, tp per (model, split, map) at 0.5 over usable rows.
WITH u AS (
  SELECT model, split_row, map, CAST(winner_is_A AS DOUBLE) AS y, pred_prob_A AS p
  FROM predictions
  WHERE winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
)
SELECT model, split_row, map,
       count(*) FILTER (WHERE p < 0.5 AND y <> 1) AS tn,
       count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
       count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn,
       count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp
FROM u GROUP BY model, split_row, map
