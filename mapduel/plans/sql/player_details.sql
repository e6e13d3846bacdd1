-- Every player with the current team.
SELECT p.slug, p.id AS player_id, p.name, p.team_id, t.name AS team_name, t.slug AS team_slug, t.rank AS team_rank
FROM players p LEFT JOIN teams t ON t.id = p.team_id
