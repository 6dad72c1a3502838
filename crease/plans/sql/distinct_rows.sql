-- Match rows with whole-row duplicates removed.
SELECT DISTINCT * FROM match_info
