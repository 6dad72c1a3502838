-- Half-centuries and centuries per player.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL)
SELECT batsmen, CAST(count(CASE WHEN R BETWEEN 50 AND 99 THEN 1 END) AS BIGINT) AS Half_centuries,
  CAST(count(CASE WHEN R >= 100 THEN 1 END) AS BIGINT) AS Centuries
FROM silver GROUP BY batsmen
ORDER BY Half_centuries DESC
