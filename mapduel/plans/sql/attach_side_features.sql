-- Each team's earlier decided maps and wins, put back on the contest per side.
WITH {{contests}}, sides AS (
  SELECT match_id, map_number, date, 'A' AS side, team_A AS team, winner_is_A AS won FROM contests
  UNION ALL
  SELECT match_id, map_number, date, 'B', team_B, 1 - winner_is_A FROM contests
), before AS (
  SELECT s.match_id, s.map_number, s.side,
         count(h.won) AS maps_before, coalesce(sum(h.won), 0) AS wins_before
  FROM sides s LEFT JOIN sides h
    ON h.team = s.team AND (h.date, h.match_id, h.map_number) < (s.date, s.match_id, s.map_number)
  GROUP BY 1, 2, 3
)
SELECT c.match_id, c.map_number, c.team_A, c.team_B,
       a.maps_before AS maps_before_A, b.maps_before AS maps_before_B,
       a.wins_before AS wins_before_A, b.wins_before AS wins_before_B
FROM contests c
JOIN before a ON a.match_id = c.match_id AND a.map_number = c.map_number AND a.side = 'A'
JOIN before b ON b.match_id = c.match_id AND b.map_number = c.map_number AND b.side = 'B'
