-- Batting strike rate per batsman in overs 16 to 20.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT batsman,
  CAST(round(CAST(CAST(CAST(sum(runs_batsman) AS DOUBLE) / NULLIF(count(delivery), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS death_over_strike_rate
FROM silver WHERE bowling_over BETWEEN 16 AND 20 GROUP BY batsman
ORDER BY death_over_strike_rate DESC, batsman
