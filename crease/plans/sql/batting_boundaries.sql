-- Fours plus sixes per player and calendar year.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL)
SELECT batsmen, CAST(year(match_date) AS INT) AS Year, CAST(sum(fours) + sum(sixes) AS BIGINT) AS total_boundaries
FROM silver GROUP BY batsmen, year(match_date)
ORDER BY total_boundaries DESC NULLS LAST
