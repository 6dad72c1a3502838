-- Total runs per caught or stumped wicket.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler,
  CAST(round(CAST(CAST(CAST(sum(runs_total) AS DOUBLE) / NULLIF(count(CASE WHEN mode_of_dismissal IN ('caught', 'stumped') THEN 1 END), 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS bowling_average
FROM silver GROUP BY bowler
