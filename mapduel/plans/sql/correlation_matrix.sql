-- Pearson correlation of every ordered pair of numeric columns over pairwise non-null rows.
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
)
SELECT a."column" AS a, b."column" AS b,
       CASE WHEN count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) >= 2
             AND var_pop(a.v) FILTER (WHERE b.v IS NOT NULL) > 0 AND var_pop(b.v) FILTER (WHERE a.v IS NOT NULL) > 0
            THEN corr(a.v, b.v) END AS r
FROM long a JOIN long b ON a._rid = b._rid
GROUP BY 1, 2
