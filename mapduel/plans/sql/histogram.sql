-- Twenty equal-width bins per numeric column; a constant column has one bin.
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
), r AS (
  SELECT "column", min(v) AS lo, max(v) AS hi FROM long WHERE v IS NOT NULL GROUP BY 1
), b AS (
  SELECT l."column", CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((l.v - r.lo) / ((r.hi - r.lo) / 20)) + 1, 20) END AS bin
  FROM long l JOIN r ON l."column" = r."column" WHERE l.v IS NOT NULL
), grid AS (
  SELECT "column", lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 21) END) AS bin FROM r
)
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 20) AS lo,
       CASE WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 20) END AS hi,
       coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN (SELECT "column", bin, count(*) AS n FROM b GROUP BY 1, 2) c ON g."column" = c."column" AND g.bin = c.bin
