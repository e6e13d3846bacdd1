-- The first six predictions of each logistic model, in match order.
SELECT model, pos, match_id, map_number, team_A, team_B, winner, pred_prob_A
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY match_id, map_number) AS INTEGER) AS pos
      FROM predictions WHERE model IN ('logreg', 'logreg_calibrated') AND split_row IN ('val', 'test'))
WHERE pos <= 6
