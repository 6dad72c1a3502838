-- Silver deliveries: balls keeping all seven validity rules.
SELECT * FROM deliveries
WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
  AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
  AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
