-- Two rows per contest, one per side.
WITH {{contests}}
SELECT match_id, map_number, 'A' AS side, date, map, team_A AS team, team_B AS opponent, winner_is_A AS won FROM contests
UNION ALL
SELECT match_id, map_number, 'B', date, map, team_B, team_A, 1 - winner_is_A FROM contests
