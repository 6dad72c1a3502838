-- Best figures per bowler (most wickets, then fewest runs), one row per tied match.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
), figs AS (
  SELECT bowler, match_key, count(player_out) AS w, sum(runs_batsman) AS r
  FROM silver WHERE mode_of_dismissal IS NULL OR mode_of_dismissal <> 'run out'
  GROUP BY bowler, match_key
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY bowler ORDER BY w DESC, r ASC) AS rk FROM figs
)
SELECT bowler, concat_ws('/', CAST(w AS VARCHAR), CAST(r AS VARCHAR)) AS best_bowling_figure
FROM ranked WHERE rk = 1
