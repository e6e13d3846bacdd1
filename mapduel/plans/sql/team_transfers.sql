-- Per team, the newest ten transfers in or out.
WITH t AS (
  SELECT id, action_date, team_to_id, unnest(list_distinct(list_filter([team_from_id, team_to_id], lambda x: x IS NOT NULL))) AS team_id
  FROM transfers
)
SELECT team_id, pos, id AS transfer_id, action_date, CASE WHEN team_id = team_to_id THEN 'in' ELSE 'out' END AS direction
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY team_id ORDER BY action_date DESC, id DESC) AS INTEGER) AS pos FROM t)
WHERE pos <= 10
