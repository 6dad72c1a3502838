-- Dot balls, balls and dot-ball percentage per bowler with at least one dot ball.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, dots AS dot_balls_count, n AS total_balls_count,
  CAST(round(CAST(CAST(dots / n * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS dot_ball_percentage
FROM (SELECT bowler, CAST(count(CASE WHEN runs_total = 0 THEN 1 END) AS BIGINT) AS dots, CAST(count(*) AS BIGINT) AS n
      FROM silver GROUP BY bowler)
WHERE dots > 0
