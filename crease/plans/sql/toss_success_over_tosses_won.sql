-- Share of tosses won that each team turned into a win.
WITH silver AS (
  SELECT match_key, season, match_no, match_date, ground, team_1, team_2,
    NULLIF(toss_winner_code, 'NONE') AS toss_winner_code,
    toss_decision, NULLIF(winner, 'NONE') AS winner, win_mode, win_margin, player_of_match
  FROM (SELECT DISTINCT * FROM match_info
        WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
)
SELECT toss_winner_code, CAST(count(*) AS BIGINT) AS tosses_won,
  CAST(count(CASE WHEN winner = toss_winner_code THEN 1 END) AS BIGINT) AS count,
  CAST(count(CASE WHEN winner = toss_winner_code THEN 1 END) AS DOUBLE) / count(*) * 100 AS success_rate
FROM silver WHERE toss_winner_code IS NOT NULL GROUP BY toss_winner_code
