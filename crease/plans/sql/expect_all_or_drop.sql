-- Match rows keeping the date, ground and teams rules.
SELECT * FROM match_info WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL
