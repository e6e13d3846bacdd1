-- Per map: support and eligibility for a specialist and a bootstrap.
WITH {{contests}}
SELECT map, count(*) AS n, count(*) FILTER (WHERE split_row = 'train') AS n_train,
       count(*) FILTER (WHERE split_row = 'val') AS n_val, count(*) FILTER (WHERE split_row = 'test') AS n_test,
       count(*) >= 50 AND count(*) FILTER (WHERE split_row = 'train') >= 30 AND count(*) FILTER (WHERE split_row = 'test') >= 1 AS specialist,
       count(*) FILTER (WHERE split_row = 'test') >= 20 AND count(*) FILTER (WHERE split_row = 'train') >= 10 AS bootstrap
FROM contests GROUP BY map
