-- Balls, runs, dismissals and strike rate per (bowler, batsman) match-up.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, batsman, balls, runs, dismissals,
  CAST(round(CAST(CAST(runs / balls * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS strike_rate
FROM (
  SELECT bowler, batsman, CAST(count(*) AS BIGINT) AS balls, CAST(sum(runs_batsman) AS BIGINT) AS runs,
    CAST(count(CASE WHEN player_out = batsman AND lower(trim(mode_of_dismissal)) IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket') THEN 1 END) AS BIGINT) AS dismissals
  FROM silver GROUP BY bowler, batsman)
