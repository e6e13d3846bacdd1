-- Contests and share per map and per map position.
WITH {{contests}}
SELECT dimension, value, count(*) AS count, count(*) / (SELECT count(*) FROM contests) AS share FROM (
  SELECT 'map' AS dimension, map AS value FROM contests
  UNION ALL SELECT 'map_number', CAST(map_number AS VARCHAR) FROM contests
) GROUP BY 1, 2
