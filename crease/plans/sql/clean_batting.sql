-- Silver batting: rows with a match number, R and B renamed.
SELECT match_key, match_no, match_date, batsmen, wicket_status, R AS runs_scored, B AS balls_faced, fours, sixes
FROM batting WHERE match_no IS NOT NULL
