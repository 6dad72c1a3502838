-- Yearly strike rate per player with an Aggressive or Defensive label.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL),
agg AS (
  SELECT batsmen, CAST(year(match_date) AS INT) AS Year, CAST(sum(R) AS BIGINT) AS total_runs,
    CAST(sum(B) AS BIGINT) AS total_balls_faced, CAST(count(*) AS BIGINT) AS total_matches
  FROM silver GROUP BY batsmen, year(match_date)
), rated AS (
  SELECT *, CAST(round(CAST(CAST(CAST(total_runs AS DOUBLE) / total_matches AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS batting_average,
    CAST(round(CAST(CAST(CAST(total_runs AS DOUBLE) / NULLIF(total_balls_faced, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS strike_rate
  FROM agg
)
SELECT *, CASE WHEN strike_rate >= 150 THEN 'Aggressive' ELSE 'Defensive' END AS player_category
FROM rated ORDER BY strike_rate DESC NULLS LAST
