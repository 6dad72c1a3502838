-- Every player's innings in match-date order with ground and running total.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL), silver_matches AS (
  SELECT DISTINCT * FROM match_info
  WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL
),
rows AS (
  SELECT b.batsmen, b.match_key, m.match_date, m.ground AS location_match, b.R
  FROM silver b JOIN silver_matches m ON b.match_key = m.match_key
  WHERE b.batsmen IS NOT NULL
)
SELECT batsmen,
  CAST(row_number() OVER (PARTITION BY batsmen ORDER BY match_date, match_key, R NULLS FIRST, location_match) AS INT) AS id,
  CAST(match_key AS VARCHAR) AS match_key, match_date, location_match, R,
  CAST(sum(R) OVER (PARTITION BY batsmen ORDER BY match_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_runs
FROM rows
