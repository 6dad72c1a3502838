-- Wins per team over both team columns, every team named.
WITH silver AS (
  SELECT match_key, season, match_no, match_date, ground, team_1, team_2,
    CASE WHEN toss_winner_code = 'NONE' THEN NULL ELSE NULLIF(winner, 'NONE') END AS toss_winner_code,
    toss_decision, NULLIF(winner, 'NONE') AS winner, win_mode, win_margin, player_of_match
  FROM (SELECT DISTINCT * FROM match_info
        WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
),
sides AS (SELECT team_1 AS team, winner = team_1 AS won FROM silver UNION ALL SELECT team_2, winner = team_2 FROM silver)
SELECT team AS team_name, CAST(count(CASE WHEN won THEN 1 END) AS BIGINT) AS total_wins
FROM sides GROUP BY team ORDER BY total_wins DESC, team_name
