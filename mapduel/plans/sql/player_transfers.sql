-- Per player, the newest ten transfers as a player (not as a coach).
SELECT player_id, pos, id AS transfer_id, action_date, team_from_id, team_to_id
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY player_id ORDER BY action_date DESC, id DESC) AS INTEGER) AS pos
      FROM transfers WHERE is_coach = false)
WHERE pos <= 10
