-- Year-month, weekday and days since the first contest, per contest.
WITH {{contests}}
SELECT match_id, map_number, strftime(date, '%Y-%m') AS ym, dayname(date) AS weekday,
       CAST(date_diff('day', (SELECT min(date) FROM contests), date) AS INTEGER) AS day_index
FROM contests
