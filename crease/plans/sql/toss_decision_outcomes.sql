-- Matches and toss-winner wins per ground and toss decision, with the real toss winner.
WITH silver AS (
  SELECT match_key, ground, toss_decision, NULLIF(toss_winner_code, 'NONE') AS toss_winner_code, NULLIF(winner, 'NONE') AS winner
  FROM (SELECT DISTINCT * FROM match_info
        WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
), once AS (
  SELECT * FROM silver WHERE toss_winner_code IS NOT NULL AND toss_decision IS NOT NULL
  QUALIFY match_key IS NULL OR row_number() OVER (PARTITION BY match_key ORDER BY toss_decision DESC, ground DESC, toss_winner_code DESC, winner DESC NULLS LAST) = 1
)
SELECT ground, toss_decision, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(CASE WHEN winner = toss_winner_code THEN 1 END) AS BIGINT) AS toss_winner_wins,
  CAST(count(CASE WHEN winner = toss_winner_code THEN 1 END) AS DOUBLE) / count(*) * 100 AS toss_winner_win_share
FROM once
GROUP BY ground, toss_decision
