-- Match rows with exact NONE winners and toss winners as NULL.
SELECT match_key, season, match_no, match_date, ground, team_1, team_2, NULLIF(toss_winner_code, 'NONE') AS toss_winner_code,
  toss_decision, NULLIF(winner, 'NONE') AS winner, win_mode, win_margin, player_of_match
FROM match_info
