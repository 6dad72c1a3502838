-- Silver matches: validated, deduplicated, NONE as NULL, toss column set to the winner.
SELECT match_key, season, match_no, match_date, ground, team_1, team_2,
  CASE WHEN toss_winner_code = 'NONE' THEN NULL ELSE NULLIF(winner, 'NONE') END AS toss_winner_code,
  toss_decision, NULLIF(winner, 'NONE') AS winner, win_mode, win_margin, player_of_match
FROM (SELECT DISTINCT * FROM match_info
      WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
