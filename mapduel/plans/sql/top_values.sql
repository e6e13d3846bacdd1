-- Ten commonest values of each text column, with share, distinct count and leftovers.
WITH {{contests}}, long AS (
  UNPIVOT (SELECT map, team_A, team_B, winner, split_row, split_match FROM contests) ON COLUMNS(*) INTO NAME "column" VALUE v
), c AS (SELECT "column", v, count(*) AS n FROM long GROUP BY 1, 2),
d AS (SELECT "column", count(*) AS distinct_n FROM c GROUP BY 1)
SELECT c."column", CAST(row_number() OVER (PARTITION BY c."column" ORDER BY n DESC, v) AS INTEGER) AS pos, v AS value,
       n AS count, n / (SELECT count(*) FROM contests) AS share, d.distinct_n AS distinct,
       greatest(d.distinct_n - 10, 0) AS others
FROM c JOIN d ON c."column" = d."column"
QUALIFY pos <= 10
