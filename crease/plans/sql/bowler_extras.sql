-- Total extras conceded per bowler on silver deliveries.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, CAST(sum(runs_extras) AS BIGINT) AS total_extras
FROM silver GROUP BY bowler
ORDER BY total_extras DESC, bowler
