-- Seeded 70/15/15 shuffle of contests by the md5 of '42:match_id:map_number'.
WITH {{contests}}
SELECT match_id, map_number,
       CASE WHEN k < floor(0.7 * n) THEN 'train' WHEN k < floor(0.85 * n) THEN 'val' ELSE 'test' END AS split
FROM (
  SELECT match_id, map_number, count(*) OVER () AS n,
         row_number() OVER (ORDER BY CAST('0x' || substr(md5('42:' || match_id || ':' || map_number), 1, 8) AS BIGINT), match_id, map_number) - 1 AS k
  FROM contests
)
