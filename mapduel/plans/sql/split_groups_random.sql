-- Seeded 70/15/15 shuffle of matches by the md5 of '42:match_id'.
WITH {{contests}}, m AS (
  SELECT match_id, count(*) OVER () AS n,
         row_number() OVER (ORDER BY CAST('0x' || substr(md5('42:' || match_id), 1, 8) AS BIGINT), match_id) - 1 AS k
  FROM (SELECT DISTINCT match_id FROM contests)
)
SELECT c.match_id, c.map_number,
       CASE WHEN k < floor(0.7 * n) THEN 'train' WHEN k < floor(0.85 * n) THEN 'val' ELSE 'test' END AS split
FROM contests c JOIN m ON c.match_id = m.match_id
