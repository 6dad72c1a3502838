-- Scorecards against the ball-by-ball data, per match and batsman.
WITH cards AS (
  SELECT match_key, lower(trim(batsmen, ' ')) AS player, sum(R) AS card_runs, sum(B) AS card_balls
  FROM (SELECT DISTINCT * FROM batting) WHERE match_key IS NOT NULL AND batsmen IS NOT NULL AND R IS NOT NULL GROUP BY ALL
), balls AS (
  SELECT match_key, lower(trim(batsman, ' ')) AS player, sum(runs_batsman) AS ball_runs,
    count(*) FILTER (extras_type IS DISTINCT FROM 'wides') AS ball_balls
  FROM (SELECT DISTINCT * FROM deliveries) WHERE match_key IS NOT NULL AND batsman IS NOT NULL GROUP BY ALL
)
SELECT match_key, player, CAST(card_runs AS BIGINT) AS card_runs, CAST(ball_runs AS BIGINT) AS ball_runs,
  CAST(card_balls AS BIGINT) AS card_balls, ball_balls,
  CASE WHEN b.match_key IS NULL THEN 'only scorecard' WHEN c.match_key IS NULL THEN 'only deliveries'
    WHEN card_runs = ball_runs AND card_balls = ball_balls THEN 'agrees' ELSE 'differs' END AS verdict
FROM cards c FULL JOIN balls b USING (match_key, player)
