-- Runs off the bat per ball, per bowler.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler,
  CAST(round(CAST(CAST(sum(runs_batsman) / NULLIF(count(delivery), 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS economy_rate
FROM silver GROUP BY bowler
