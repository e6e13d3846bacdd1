-- Tukey fences per numeric column and the values strictly outside them.
WITH {{contests}}, wide AS (SELECT row_number() OVER () AS _rid, * FROM contests), long AS (
  SELECT _rid, 'match_id' AS "column", CAST(match_id AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'map_number' AS "column", CAST(map_number AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'team_A_rank' AS "column", CAST(team_A_rank AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'team_B_rank' AS "column", CAST(team_B_rank AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'rank_diff' AS "column", CAST(rank_diff AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'abs_rank_diff' AS "column", CAST(abs_rank_diff AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'picked_by_is_A' AS "column", CAST(picked_by_is_A AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'is_decider' AS "column", CAST(is_decider AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'map_winrate_A' AS "column", CAST(map_winrate_A AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'map_winrate_B' AS "column", CAST(map_winrate_B AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'recent_form_A' AS "column", CAST(recent_form_A AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'recent_form_B' AS "column", CAST(recent_form_B AS DOUBLE) AS v FROM wide
  UNION ALL SELECT _rid, 'winner_is_A' AS "column", CAST(winner_is_A AS DOUBLE) AS v FROM wide
), q AS (
  SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL GROUP BY 1
)
SELECT q."column", q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       100.0 * count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / (SELECT count(*) FROM contests) AS outlier_pct
FROM q JOIN long l ON l."column" = q."column"
GROUP BY q."column", q1, q3
