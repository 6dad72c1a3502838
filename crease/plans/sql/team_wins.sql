-- Wins per team from both team columns, NULL for teams seen in only one column.
WITH silver AS (
  SELECT match_key, season, match_no, match_date, ground, team_1, team_2,
    CASE WHEN toss_winner_code = 'NONE' THEN NULL ELSE NULLIF(winner, 'NONE') END AS toss_winner_code,
    toss_decision, NULLIF(winner, 'NONE') AS winner, win_mode, win_margin, player_of_match
  FROM (SELECT DISTINCT * FROM match_info
        WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
),
a AS (SELECT team_1, count(CASE WHEN winner = team_1 THEN 1 END) AS w FROM silver GROUP BY team_1),
b AS (SELECT team_2, count(CASE WHEN winner = team_2 THEN 1 END) AS w FROM silver GROUP BY team_2)
SELECT a.team_1 AS team_name, CAST(a.w + b.w AS BIGINT) AS total_wins
FROM a FULL OUTER JOIN b ON a.team_1 = b.team_2
ORDER BY total_wins DESC NULLS LAST
