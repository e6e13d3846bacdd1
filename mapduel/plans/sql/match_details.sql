-- Every match that has a slug, with its teams, the state of its series and tournament, and its games.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY fetched_at DESC, fetched_for DESC, coalesce(len(match_maps), 0) DESC, coalesce(len(games), 0) DESC,
               match_maps DESC NULLS LAST, games DESC NULLS LAST, slug DESC NULLS LAST, status DESC NULLS LAST
    ) AS rn FROM match_feed)
  WHERE rn = 1 AND slug IS NOT NULL
)
SELECT m.slug, m.id AS match_id, m.status, try_strptime(substr(m.start_date, 1, 19), '%Y-%m-%dT%H:%M:%S') AS start,
       m.series.status AS series_status, m.tournament.status AS tournament_status,
       a.name AS team1_name, a.slug AS team1_slug, a.rank AS team1_rank,
       b.name AS team2_name, b.slug AS team2_slug, b.rank AS team2_rank,
       coalesce(list_transform(list_filter(m.games, lambda g: g IS NOT NULL),
                lambda g: row(g.map_name, g.team1_score, g.team2_score, g.winner_team_clan.team.id)), []) AS games
FROM latest m LEFT JOIN teams a ON a.id = m.team1.id LEFT JOIN teams b ON b.id = m.team2.id
