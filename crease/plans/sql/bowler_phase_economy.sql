-- Balls, runs conceded, runs per over and dot-ball share per bowler and innings phase.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, phase, balls, runs_conceded,
  CAST(round(CAST(CAST(CAST(runs_conceded AS DOUBLE) / balls * 6.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS runs_per_over,
  CAST(round(CAST(CAST(dots / balls * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS dot_ball_percentage
FROM (
  SELECT bowler,
    CASE WHEN bowling_over BETWEEN 1 AND 6 THEN 'powerplay' WHEN bowling_over BETWEEN 7 AND 15 THEN 'middle'
         WHEN bowling_over BETWEEN 16 AND 20 THEN 'death' END AS phase,
    CAST(count(*) AS BIGINT) AS balls, CAST(sum(runs_total) AS BIGINT) AS runs_conceded,
    count(CASE WHEN runs_total = 0 THEN 1 END) AS dots
  FROM silver GROUP BY ALL)
