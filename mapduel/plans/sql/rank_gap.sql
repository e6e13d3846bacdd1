-- Both tracked ranks of each contest, their difference and its size.
WITH {{contests}}
SELECT match_id, map_number, team_A, team_B, team_A_rank, team_B_rank,
       CAST(team_A_rank - team_B_rank AS INTEGER) AS rank_diff,
       CAST(abs(team_A_rank - team_B_rank) AS INTEGER) AS abs_rank_diff
FROM contests
