-- Balls, dismissals of any mode and balls per dismissal per bowler.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, deliveries, wickets,
  CAST(round(CAST(CAST(CAST(deliveries AS DOUBLE) / NULLIF(wickets, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS strike_rate
FROM (SELECT bowler, CAST(count(delivery) AS BIGINT) AS deliveries, CAST(count(mode_of_dismissal) AS BIGINT) AS wickets
      FROM silver GROUP BY bowler)
