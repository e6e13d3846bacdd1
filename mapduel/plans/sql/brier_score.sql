-- Mean squared error of usable scores per (model, split).
SELECT model, split_row, count(*) AS n, avg(power(pred_prob_A - winner_is_A, 2)) AS brier
FROM predictions
WHERE winner_is_A IS NOT NULL AND pred_prob_A IS NOT NULL AND NOT isnan(pred_prob_A) AND NOT isinf(pred_prob_A)
GROUP BY model, split_row
