-- Win rate over all earlier decided plays of the map.
WITH {{contests}}
SELECT match_id, map_number, map_winrate_A, map_winrate_B FROM contests
