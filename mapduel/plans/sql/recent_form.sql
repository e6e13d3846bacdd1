-- Win rate over each side's previous ten decided maps.
WITH {{contests}}
SELECT match_id, map_number, recent_form_A, recent_form_B FROM contests
