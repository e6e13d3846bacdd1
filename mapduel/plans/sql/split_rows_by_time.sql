-- 70/15/15 split of contests by time.
WITH {{contests}}
SELECT match_id, map_number, split_row FROM contests
