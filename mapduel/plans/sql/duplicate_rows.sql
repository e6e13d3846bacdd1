-- Veto-log rows and how many repeat an earlier row exactly.
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM map_picks)) AS duplicates
FROM map_picks
