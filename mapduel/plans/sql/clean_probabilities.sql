-- Scores with NaN and infinities as null, and clipped for log-loss.
SELECT match_id, map_number, model, p,
       CASE WHEN p IS NULL THEN NULL ELSE least(greatest(p, 1e-12), 1 - 1e-12) END AS p_clipped
FROM (
  SELECT match_id, map_number, model,
         CASE WHEN pred_prob_A IS NULL OR isnan(pred_prob_A) OR isinf(pred_prob_A) THEN NULL
              ELSE pred_prob_A END AS p
  FROM predictions
)
