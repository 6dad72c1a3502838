-- One player's innings (the player with the most silver innings, ties to the first name) in date order.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL), silver_matches AS (
  SELECT DISTINCT * FROM match_info
  WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL
),
pick AS (SELECT batsmen FROM silver WHERE batsmen IS NOT NULL GROUP BY batsmen ORDER BY count(*) DESC, batsmen LIMIT 1),
rows AS (
  SELECT b.match_key, m.match_date, m.ground AS location_match, b.R
  FROM silver b JOIN silver_matches m ON b.match_key = m.match_key
  WHERE b.batsmen = (SELECT batsmen FROM pick)
)
SELECT CAST(row_number() OVER (ORDER BY match_date, match_key, R NULLS FIRST, location_match) AS INT) AS id,
  CAST(match_key AS VARCHAR) AS match_key, match_date, location_match, R,
  CAST(sum(R) OVER (ORDER BY match_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS cumulative_runs
FROM rows
