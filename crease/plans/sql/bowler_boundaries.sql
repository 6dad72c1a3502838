-- Balls hit for 4 or 6 per bowler with at least one.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, CAST(count(*) AS BIGINT) AS boundaries_conceded
FROM silver WHERE runs_batsman IN (4, 6) GROUP BY bowler
ORDER BY boundaries_conceded DESC, bowler
