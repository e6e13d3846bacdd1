-- The ten best win rates among teams with at least ten decided maps.
WITH {{contests}}
SELECT CAST(row_number() OVER (ORDER BY sum(won) / count(*) DESC, count(*) DESC, team) AS INTEGER) AS pos,
       team, count(*) AS played, CAST(sum(won) AS BIGINT) AS wins, sum(won) / count(*) AS win_rate
FROM (SELECT team_A AS team, winner_is_A AS won FROM contests UNION ALL SELECT team_B, 1 - winner_is_A FROM contests)
WHERE won IS NOT NULL GROUP BY team HAVING count(*) >= 10 QUALIFY pos <= 10
