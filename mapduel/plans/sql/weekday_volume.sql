-- Contests and share per weekday.
WITH {{contests}}
SELECT dayname(date) AS weekday, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM contests WHERE date IS NOT NULL GROUP BY 1
