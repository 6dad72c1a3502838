-- Ten-column career card per player.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL), card AS (
  SELECT batsmen AS player_name,
    CAST(count(DISTINCT match_key) AS BIGINT) AS matches_played,
    CAST(sum(R) AS BIGINT) AS total_runs_scored,
    CAST(count(CASE WHEN R BETWEEN 50 AND 99 THEN 1 END) AS BIGINT) AS Half_centuries,
    CAST(count(CASE WHEN R >= 100 THEN 1 END) AS BIGINT) AS Centuries,
    CAST(sum(fours) AS BIGINT) AS Fours,
    CAST(sum(sixes) AS BIGINT) AS Sixes,
    CAST((200 * sum(R) + count(CASE WHEN wicket_status IS NOT NULL AND wicket_status NOT LIKE '%not out%' THEN 1 END)) // (2 * NULLIF(count(CASE WHEN wicket_status IS NOT NULL AND wicket_status NOT LIKE '%not out%' THEN 1 END), 0)) AS DOUBLE) / 100 AS Batting_average,
    CASE WHEN sum(B) > 0 THEN CAST((20000 * sum(R) + sum(B)) // (2 * sum(B)) AS DOUBLE) / 100 END AS strike_rate,
    CAST(count(CASE WHEN wicket_status IS NOT NULL AND wicket_status NOT LIKE '%not out%' AND R < 10 THEN 1 END) AS BIGINT) AS Times_dismissed_below_10
  FROM silver GROUP BY batsmen 
)
SELECT * FROM card
