-- First four players per search text: exact, then prefix, then substring; ties by id.
WITH q(query) AS (VALUES ('sho'), (' TOR '), ('Shogon'), ('fybri'), ('zz')),
h AS (
  SELECT q.query, p.id AS player_id, p.name, p.slug,
         CASE WHEN lower(p.name) = lower(trim(q.query)) THEN 0
              WHEN starts_with(lower(p.name), lower(trim(q.query))) THEN 1 ELSE 2 END AS tier
  FROM players p, q WHERE p.discipline_id = 1 AND contains(lower(p.name), lower(trim(q.query)))
)
SELECT query, pos, player_id, name, slug
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY tier, player_id) AS INTEGER) AS pos FROM h)
WHERE pos <= 4
