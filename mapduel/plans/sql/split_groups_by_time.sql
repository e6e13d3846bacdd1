-- 70/15/15 split of matches by time.
WITH {{contests}}
SELECT match_id, map_number, split_match FROM contests
