-- Runs and strike rate over each batsman's last five innings.
WITH innings AS (
  SELECT DISTINCT * FROM batting WHERE match_no IS NOT NULL AND match_date IS NOT NULL AND R IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY batsmen ORDER BY match_date, match_key NULLS FIRST, R, B NULLS FIRST) AS innings_no FROM innings
), rolled AS (
  SELECT *, count(*) OVER w AS counted, sum(R) OVER w AS runs, sum(CASE WHEN B IS NOT NULL THEN R END) OVER w AS known, sum(B) OVER w AS balls
  FROM numbered WINDOW w AS (PARTITION BY batsmen ORDER BY innings_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT batsmen, CAST(innings_no AS INT) AS innings_no, match_key, match_date, R, B, CAST(counted AS INT) AS innings_counted,
  CAST(runs AS BIGINT) AS rolling_runs,
  CASE WHEN balls > 0 THEN CAST((20000 * known + balls) // (2 * balls) AS DOUBLE) / 100 END AS rolling_strike_rate
FROM rolled
