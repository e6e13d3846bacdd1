-- Count, share and label mean of each split under both split columns.
WITH {{contests}}
SELECT scheme, split, count(*) AS count, count(*) / (SELECT count(*) FROM contests) AS share, avg(winner_is_A) AS label_mean
FROM (
  SELECT 'split_row' AS scheme, split_row AS split, winner_is_A FROM contests
  UNION ALL SELECT 'split_match', split_match, winner_is_A FROM contests
) GROUP BY 1, 2
