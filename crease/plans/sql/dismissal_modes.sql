-- Balls per exact dismissal mode, NULL shown as not out.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT coalesce(mode_of_dismissal, 'not out') AS mode_of_dismissal, dismissal_count
FROM (SELECT mode_of_dismissal, CAST(count(*) AS BIGINT) AS dismissal_count FROM silver GROUP BY mode_of_dismissal)
