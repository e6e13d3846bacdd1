-- Accuracy, AUC, Brier and log-loss per (task, model), all splits.
WITH u AS (
  SELECT task, model, CAST(winner_is_A AS DOUBLE) AS y, pred_prob_A AS p
  FROM predictions
  WHERE winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
), s AS (
  SELECT task, model, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
  FROM u GROUP BY task, model, p
), r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY task, model ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM s
), auc AS (
  SELECT task, model,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM r GROUP BY task, model
)
SELECT u.task, u.model, count(*) AS n,
       avg(CASE WHEN (CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy,
       any_value(auc.roc_auc) AS roc_auc,
       avg(power(p - y, 2)) AS brier,
       avg(-(y * ln(least(greatest(p, 1e-12), 1 - 1e-12)) + (1 - y) * ln(1 - least(greatest(p, 1e-12), 1 - 1e-12)))) AS log_loss
FROM u JOIN auc ON u.task = auc.task AND u.model = auc.model
GROUP BY u.task, u.model
