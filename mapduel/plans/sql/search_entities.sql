-- First four teams per search text: exact, then prefix, then substring; ties by id.
WITH q(query) AS (VALUES ('nova'), (' IRON '), ('ünited'), ('ro'), ('zz')),
h AS (
  SELECT q.query, t.id AS team_id, t.name,
         CASE WHEN lower(t.name) = lower(trim(q.query)) THEN 0
              WHEN starts_with(lower(t.name), lower(trim(q.query))) THEN 1 ELSE 2 END AS tier
  FROM teams t, q WHERE t.discipline_id = 1 AND contains(lower(t.name), lower(trim(q.query)))
)
SELECT query, pos, team_id, name
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY tier, team_id) AS INTEGER) AS pos FROM h)
WHERE pos <= 4
