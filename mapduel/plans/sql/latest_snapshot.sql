-- The last poll of each live match: greatest time, then greatest id.
SELECT match_id, id, ts, payload
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ts DESC, id DESC) AS rn FROM snapshots)
WHERE rn = 1
