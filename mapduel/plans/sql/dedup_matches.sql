-- First delivery of each match id: earliest fetch, then lowest requesting team, then the fullest document.
SELECT id, fetched_for, fetched_at, status, slug
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at, fetched_for, coalesce(len(match_maps), 0) DESC, coalesce(len(games), 0) DESC,
             match_maps DESC NULLS LAST, games DESC NULLS LAST, slug DESC NULLS LAST, status DESC NULLS LAST
  ) AS rn FROM match_feed)
WHERE rn = 1
