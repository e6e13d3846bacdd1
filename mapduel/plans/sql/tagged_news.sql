-- Per tracked slug, the newest five English section-1 news items tagged with it.
WITH n AS (
  SELECT id, published_at, unnest(list_distinct(tags)) AS tag FROM news
  WHERE rank BETWEEN 0 AND 2 AND locale = 'en' AND section = 1 AND discipline_id = 1
)
SELECT tag AS slug, pos, id AS news_id, published_at
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY published_at DESC, id DESC) AS INTEGER) AS pos
      FROM n WHERE tag IN (SELECT slug FROM rankings))
WHERE pos <= 5
