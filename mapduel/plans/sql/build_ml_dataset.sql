-- The ML-ready contest table of the veto log (history by direct lookup of earlier decided maps).
WITH {{contests}}
SELECT * FROM contests
