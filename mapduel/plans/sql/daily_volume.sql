-- Spread of contests per day over days with contests.
WITH {{contests}}
SELECT count(*) AS days, avg(n) AS mean, quantile_cont(n, 0.5) AS median, min(n) AS min, max(n) AS max
FROM (SELECT date, count(*) AS n FROM contests WHERE date IS NOT NULL GROUP BY date)
