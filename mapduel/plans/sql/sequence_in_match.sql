-- Each played map's 1-based position in its match, in veto-log order.
WITH {{contests}}
SELECT match_id, date, map, map_number FROM contests
