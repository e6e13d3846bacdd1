-- Ten right-closed bins of test scores per model.
WITH u AS (
  SELECT model, CAST(winner_is_A AS DOUBLE) AS y, pred_prob_A AS p
  FROM predictions
  WHERE split_row = 'test' AND winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL
    AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
)
SELECT model, CAST(greatest(ceil(p * 10) - 1, 0) AS INTEGER) AS bin, count(*) AS n, avg(p) AS mean_pred, avg(y) AS pos_rate
FROM u GROUP BY 1, 2
