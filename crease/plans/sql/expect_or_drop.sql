-- Batting rows keeping rule valid_match_no.
SELECT * FROM batting WHERE match_no IS NOT NULL
