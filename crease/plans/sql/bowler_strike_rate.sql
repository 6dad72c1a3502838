-- n / (6W + 1e-6) * 6 with W the caught or stumped wickets; NULL without one.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler,
  CAST(round(CAST(CAST(CAST(n AS DOUBLE) / (6.0 * CAST(NULLIF(w, 0) AS DOUBLE) + CAST(0.000001 AS DOUBLE)) * 6.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS strike_rate
FROM (SELECT bowler, count(*) AS n, count(CASE WHEN mode_of_dismissal IN ('caught', 'stumped') THEN 1 END) AS w FROM silver GROUP BY bowler)
