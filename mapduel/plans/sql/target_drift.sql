-- Per month, label mean as a percentage and labelled count.
WITH {{contests}}
SELECT strftime(date, '%Y-%m') AS month, 100.0 * avg(winner_is_A) AS label_pct, count(*) AS n
FROM contests WHERE winner_is_A IS NOT NULL AND date IS NOT NULL GROUP BY 1
