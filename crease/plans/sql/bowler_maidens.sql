-- Over groups with no runs conceded, per bowler with at least one.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
)
SELECT bowler, CAST(count(*) AS BIGINT) AS maiden_overs
FROM (SELECT match_key, innings_order, bowling_over, bowler, sum(runs_total) AS r
      FROM silver GROUP BY match_key, innings_order, bowling_over, bowler)
WHERE r = 0 GROUP BY bowler
ORDER BY maiden_overs DESC, bowler
