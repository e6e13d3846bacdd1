-- Missing share of all cells; non-null share of text cells and of numeric cells.
WITH {{contests}}, t AS (
  SELECT 'map' AS c, map AS v FROM contests
  UNION ALL SELECT 'team_A' AS c, team_A AS v FROM contests
  UNION ALL SELECT 'team_B' AS c, team_B AS v FROM contests
  UNION ALL SELECT 'winner' AS c, winner AS v FROM contests
  UNION ALL SELECT 'split_row' AS c, split_row AS v FROM contests
  UNION ALL SELECT 'split_match' AS c, split_match AS v FROM contests
), n AS (
  SELECT 'match_id' AS c, CAST(match_id AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'map_number' AS c, CAST(map_number AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'team_A_rank' AS c, CAST(team_A_rank AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'team_B_rank' AS c, CAST(team_B_rank AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'rank_diff' AS c, CAST(rank_diff AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'abs_rank_diff' AS c, CAST(abs_rank_diff AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'picked_by_is_A' AS c, CAST(picked_by_is_A AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'is_decider' AS c, CAST(is_decider AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'map_winrate_A' AS c, CAST(map_winrate_A AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'map_winrate_B' AS c, CAST(map_winrate_B AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'recent_form_A' AS c, CAST(recent_form_A AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'recent_form_B' AS c, CAST(recent_form_B AS DOUBLE) AS v FROM contests
  UNION ALL SELECT 'winner_is_A' AS c, CAST(winner_is_A AS DOUBLE) AS v FROM contests
)
SELECT 100.0 * ((SELECT count(*) FILTER (WHERE v IS NULL) FROM t) + (SELECT count(*) FILTER (WHERE v IS NULL) FROM n)
                + (SELECT count(*) FILTER (WHERE date IS NULL) FROM contests)) / ((SELECT count(*) FROM contests) * 20) AS missing_pct,
       100.0 * (SELECT count(v) FROM t) / (SELECT count(*) FROM t) AS string_pct,
       100.0 * (SELECT count(v) FROM n) / (SELECT count(*) FROM n) AS numeric_pct
