-- Teams on either side of any contest.
WITH {{contests}}
SELECT team_A AS team FROM contests UNION SELECT team_B FROM contests
