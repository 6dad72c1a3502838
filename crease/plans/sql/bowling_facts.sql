-- Gold bowling fact table: every silver bowler, sparse metrics NULL, tied best figures repeated.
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
),
base AS (
  SELECT bowler, CAST(sum(runs_extras) AS BIGINT) AS ext, count(*) AS n, count(delivery) AS nd,
    count(CASE WHEN runs_total = 0 THEN 1 END) AS dots, sum(runs_batsman) AS bat, sum(runs_total) AS tot,
    count(CASE WHEN mode_of_dismissal IN ('caught', 'stumped') THEN 1 END) AS w,
    count(CASE WHEN runs_batsman IN (4, 6) THEN 1 END) AS bnd, count(CASE WHEN mode_of_dismissal = 'caught' THEN 1 END) AS ct
  FROM silver GROUP BY bowler
),
maidens AS (
  SELECT bowler, count(*) AS m FROM (
    SELECT match_key, innings_order, bowling_over, bowler, sum(runs_total) AS r
    FROM silver GROUP BY match_key, innings_order, bowling_over, bowler) WHERE r = 0 GROUP BY bowler
),
best AS (SELECT bowler, concat_ws('/', CAST(w AS VARCHAR), CAST(r AS VARCHAR)) AS fig FROM ranked WHERE rk = 1)
SELECT b.bowler,
  b.ext AS total_extras,
  CAST(NULLIF(b.dots, 0) AS BIGINT) AS dot_balls_count,
  CAST(CASE WHEN b.dots > 0 THEN b.n END AS BIGINT) AS total_balls_count,
  CASE WHEN b.dots > 0 THEN CAST(round(CAST(CAST(b.dots / b.n * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS dot_ball_percentage,
  CAST(round(CAST(CAST(b.bat / NULLIF(b.nd, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS economy_rate,
  CAST(round(CAST(CAST(CAST(b.n AS DOUBLE) / (6.0 * CAST(NULLIF(b.w, 0) AS DOUBLE) + CAST(0.000001 AS DOUBLE)) * 6.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS strike_rate,
  best.fig AS best_bowling_figure,
  CAST(m.m AS BIGINT) AS maiden_overs,
  CAST(NULLIF(b.bnd, 0) AS BIGINT) AS boundaries_conceded,
  CAST(b.w AS BIGINT) AS wickets_taken,
  CAST(round(CAST(CAST(CAST(b.tot AS DOUBLE) / NULLIF(b.w, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS bowling_average,
  CAST(NULLIF(b.ct, 0) AS BIGINT) AS wickets_by_catches
FROM base b LEFT JOIN maidens m ON b.bowler = m.bowler LEFT JOIN best ON b.bowler = best.bowler
