-- The ten teams with the most appearances.
WITH {{contests}}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, team) AS INTEGER) AS pos, team, count(*) AS appearances
FROM (SELECT team_A AS team FROM contests UNION ALL SELECT team_B FROM contests)
GROUP BY team QUALIFY pos <= 10
