-- First-innings totals and run rate per ground and season.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
), first AS (
  SELECT match_key, sum(runs_total) AS runs, count(*) AS balls FROM silver WHERE innings_order = 1 GROUP BY match_key
), venues AS (
  SELECT DISTINCT match_key, ground, season FROM (
    SELECT DISTINCT * FROM match_info
    WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
  WHERE season IS NOT NULL
), per_ground AS (
  SELECT ground, season, CAST(count(*) AS BIGINT) AS matches, sum(runs) AS runs, sum(balls) AS balls
  FROM first JOIN venues USING (match_key) GROUP BY ground, season
)
SELECT ground, season, matches,
  CAST(round(CAST(CAST(CAST(runs AS DOUBLE) / matches AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_first_innings_total,
  CAST(round(CAST(CAST(CAST(runs AS DOUBLE) / balls * 6.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS first_innings_run_rate
FROM per_ground
