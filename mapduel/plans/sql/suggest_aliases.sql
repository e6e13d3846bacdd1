-- Spellings of the feed that neither the alias list nor a team's own name covers.
WITH sides AS (
  SELECT id AS match_id, team1.id AS team_id, regexp_replace(team1.name, '^\s+|\s+$', '', 'g') AS given FROM match_feed
  UNION ALL
  SELECT id, team2.id, regexp_replace(team2.name, '^\s+|\s+$', '', 'g') FROM match_feed
), found AS (
  SELECT lower(s.given) AS spelling, t.id, t.name, count(DISTINCT s.match_id) AS n
  FROM sides s JOIN teams t ON t.id = s.team_id
  WHERE s.given <> '' AND s.given <> t.name
    AND NOT EXISTS (SELECT 1 FROM team_aliases a WHERE a.alias = lower(s.given))
    AND NOT EXISTS (SELECT 1 FROM teams o WHERE o.id <> t.id AND lower(o.name) = lower(s.given))
  GROUP BY ALL
)
SELECT spelling, name AS canonical, n AS n_matches, n_teams
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS n_teams,
             row_number() OVER (PARTITION BY spelling ORDER BY n DESC, id) AS rn FROM found)
WHERE rn = 1
