-- Contests per calendar month.
WITH {{contests}}
SELECT strftime(date, '%Y-%m') AS month, count(*) AS rows FROM contests WHERE date IS NOT NULL GROUP BY 1
