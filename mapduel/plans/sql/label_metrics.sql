-- Accuracy, precision, recall, F1 and macro F1 per (model, split); 0 for a zero denominator.
WITH u AS (
  SELECT model, split_row, CAST(winner_is_A AS DOUBLE) AS y, pred_prob_A AS p
  FROM predictions
  WHERE winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
), c AS (
  SELECT model, split_row,
         count(*) FILTER (WHERE p < 0.5 AND y <> 1) AS tn,
         count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn,
         count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp
  FROM u GROUP BY model, split_row
)
SELECT model, split_row,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       ((CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END)
        + (CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END)) / 2 AS macro_f1
FROM c
