-- Count, mean, sample sd, min, interpolated quartiles and max per numeric column.
WITH {{contests}}, long AS (
  SELECT * FROM (UNPIVOT (SELECT CAST(match_id AS DOUBLE) AS match_id, CAST(map_number AS DOUBLE) AS map_number,
      CAST(team_A_rank AS DOUBLE) AS team_A_rank, CAST(team_B_rank AS DOUBLE) AS team_B_rank,
      CAST(rank_diff AS DOUBLE) AS rank_diff, CAST(abs_rank_diff AS DOUBLE) AS abs_rank_diff,
      CAST(picked_by_is_A AS DOUBLE) AS picked_by_is_A, CAST(is_decider AS DOUBLE) AS is_decider,
      map_winrate_A, map_winrate_B, recent_form_A, recent_form_B, CAST(winner_is_A AS DOUBLE) AS winner_is_A
    FROM contests) ON COLUMNS(*) INTO NAME "column" VALUE v)
)
SELECT "column", count(*) AS count, avg(v) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY 1
