-- Exact AUC per (model, split): share of (positive, negative) pairs ranked right, ties half.
WITH u AS (
  SELECT model, split_row, CAST(winner_is_A AS DOUBLE) AS y, pred_prob_A AS p
  FROM predictions
  WHERE winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
), s AS (
  SELECT model, split_row, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
  FROM u GROUP BY model, split_row, p
), r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, split_row ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM s
)
SELECT model, split_row,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM r GROUP BY model, split_row
