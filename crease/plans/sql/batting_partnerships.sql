-- Runs and balls per batting pair and innings.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT match_key, innings_order, least(batsman, non_striker) AS batsman_1, greatest(batsman, non_striker) AS batsman_2,
  CAST(sum(runs_total) AS BIGINT) AS partnership_runs, CAST(count(*) AS BIGINT) AS balls
FROM silver GROUP BY ALL
