-- Tracked-list ranks of both teams per match (51 when unlisted).
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetched_for) AS rn FROM match_feed) WHERE rn = 1
), r AS (SELECT id, min(rank) AS rank FROM rankings GROUP BY id)
SELECT d.id AS match_id,
       CAST(coalesce(a.rank, 51) AS INTEGER) AS team_A_rank,
       CAST(coalesce(b.rank, 51) AS INTEGER) AS team_B_rank,
       CAST(coalesce(a.rank, 51) - coalesce(b.rank, 51) AS INTEGER) AS rank_diff,
       CAST(abs(coalesce(a.rank, 51) - coalesce(b.rank, 51)) AS INTEGER) AS abs_rank_diff
FROM d LEFT JOIN r a ON d.team1.id = a.id LEFT JOIN r b ON d.team2.id = b.id
