-- Veto rows of maps that were played.
SELECT * FROM map_picks WHERE map_was_played
