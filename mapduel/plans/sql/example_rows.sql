-- The first five test contests in time order.
WITH {{contests}}
SELECT CAST(row_number() OVER (ORDER BY date, match_id, map_number) AS INTEGER) AS pos,
       match_id, date, map, map_number, team_A, team_B, winner_is_A
FROM contests WHERE split_row = 'test' QUALIFY pos <= 5
