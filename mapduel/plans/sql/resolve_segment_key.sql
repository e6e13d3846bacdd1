-- Each scoring-row map text matched to a known model map: exact, trimmed lower-case, then substring.
WITH v AS (SELECT DISTINCT map AS v FROM inference_rows WHERE map IS NOT NULL),
k AS (SELECT DISTINCT map AS k FROM models WHERE map IS NOT NULL),
p AS (
  SELECT v, k, CASE WHEN v = k THEN 0 WHEN lower(trim(v)) = lower(trim(k)) THEN 1 ELSE 2 END AS tier
  FROM v, k
  WHERE v = k OR lower(trim(v)) = lower(trim(k))
     OR contains(lower(trim(v)), lower(trim(k))) OR contains(lower(trim(k)), lower(trim(v)))
)
SELECT v.v AS map, b.k AS resolved
FROM v LEFT JOIN (SELECT v, k FROM (SELECT *, row_number() OVER (PARTITION BY v ORDER BY tier, k) AS rn FROM p) WHERE rn = 1) b
  ON v.v = b.v
