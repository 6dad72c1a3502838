-- Matches where the cleaned toss column equals the winner, as a share of all silver rows.
WITH silver AS (
  SELECT match_key, season, match_no, match_date, ground, team_1, team_2,
    CASE WHEN toss_winner_code = 'NONE' THEN NULL ELSE NULLIF(winner, 'NONE') END AS toss_winner_code,
    toss_decision, NULLIF(winner, 'NONE') AS winner, win_mode, win_margin, player_of_match
  FROM (SELECT DISTINCT * FROM match_info
        WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
)
SELECT toss_winner_code, CAST(count(*) AS BIGINT) AS count,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM silver) * 100 AS success_rate
FROM silver WHERE toss_winner_code = winner GROUP BY toss_winner_code
