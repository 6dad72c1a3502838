-- Caught or stumped wickets per bowler.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, CAST(count(CASE WHEN mode_of_dismissal IN ('caught', 'stumped') THEN 1 END) AS BIGINT) AS wickets_taken
FROM silver GROUP BY bowler
