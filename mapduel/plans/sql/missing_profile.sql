-- Per column: null count, null percentage and distinct non-null values.
WITH {{contests}}, long AS (
  SELECT 'match_id' AS c, CAST(match_id AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'date' AS c, CAST(date AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'map' AS c, CAST(map AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'map_number' AS c, CAST(map_number AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'team_A' AS c, CAST(team_A AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'team_B' AS c, CAST(team_B AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'winner' AS c, CAST(winner AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'team_A_rank' AS c, CAST(team_A_rank AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'team_B_rank' AS c, CAST(team_B_rank AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'rank_diff' AS c, CAST(rank_diff AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'abs_rank_diff' AS c, CAST(abs_rank_diff AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'picked_by_is_A' AS c, CAST(picked_by_is_A AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'is_decider' AS c, CAST(is_decider AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'map_winrate_A' AS c, CAST(map_winrate_A AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'map_winrate_B' AS c, CAST(map_winrate_B AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'recent_form_A' AS c, CAST(recent_form_A AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'recent_form_B' AS c, CAST(recent_form_B AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'winner_is_A' AS c, CAST(winner_is_A AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'split_row' AS c, CAST(split_row AS VARCHAR) AS v FROM contests
  UNION ALL SELECT 'split_match' AS c, CAST(split_match AS VARCHAR) AS v FROM contests
)
SELECT c AS "column", count(*) FILTER (WHERE v IS NULL) AS null_count,
       100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS null_pct, count(DISTINCT v) AS distinct
FROM long GROUP BY c
