-- Each tracked team found by slug, with the sorted ids of its current players.
SELECT t.slug, t.id, t.name, t.rank,
       coalesce((SELECT list_sort(list(p.id)) FROM players p WHERE p.team_id = t.id), []) AS players
FROM teams t WHERE t.slug IN (SELECT slug FROM rankings)
