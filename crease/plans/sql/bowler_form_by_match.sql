-- Rolling wickets and economy over each bowler's last five matches.
WITH silver AS (
  SELECT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
), per_match AS (
  SELECT bowler, match_key, count(*) AS balls, sum(runs_total) AS runs,
    CAST(count(CASE WHEN lower(trim(mode_of_dismissal)) IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket') THEN 1 END) AS BIGINT) AS wickets
  FROM silver GROUP BY bowler, match_key
), dates AS (
  SELECT match_key, min(match_date) AS match_date FROM (
    SELECT DISTINCT * FROM match_info
    WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
  GROUP BY match_key
), rolled AS (
  SELECT p.bowler, p.match_key, d.match_date, p.wickets,
    sum(p.wickets) OVER w AS rolling_wickets, sum(p.runs) OVER w AS rr, sum(p.balls) OVER w AS rb
  FROM per_match p JOIN dates d USING (match_key)
  WINDOW w AS (PARTITION BY p.bowler ORDER BY d.match_date, p.match_key ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT bowler, match_key, match_date, wickets, CAST(rolling_wickets AS BIGINT) AS rolling_wickets,
  CAST(round(CAST(CAST(CAST(rr AS DOUBLE) / rb * 6.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS rolling_economy
FROM rolled
