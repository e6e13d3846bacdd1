-- Counts of broken rules in the contest table.
WITH {{contests}}
SELECT * FROM (
  SELECT 'bad_date' AS rule, count(*) FILTER (WHERE date IS NULL) AS violations FROM contests
  UNION ALL SELECT 'bad_label', count(*) FILTER (WHERE winner_is_A IS NULL OR winner_is_A NOT IN (0, 1)) FROM contests
  UNION ALL SELECT 'foreign_winner', count(*) FILTER (WHERE winner IS NOT NULL AND winner IS DISTINCT FROM team_A AND winner IS DISTINCT FROM team_B) FROM contests
  UNION ALL SELECT 'bad_rank', count(*) FILTER (WHERE team_A_rank < 1 OR team_B_rank < 1) FROM contests
)
