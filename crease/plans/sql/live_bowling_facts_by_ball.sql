-- Live gold table over the feed upserted per ball.
WITH clean AS (
  SELECT match_id, try_strptime(match_date, '%Y-%m-%d %H:%M:%S') AS match_date, inning, over_no, ball, bowler,
    runs, extras, event_processed_utc_time, partition_id, event_enqueued_utc_time, umpire_note
  FROM ball_feed
  WHERE match_id IS NOT NULL AND try_strptime(match_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), latest AS (
  SELECT match_id, match_date, inning, over_no, ball, bowler, runs, extras, umpire_note FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, inning, over_no, ball
      ORDER BY event_processed_utc_time DESC NULLS LAST, match_date DESC NULLS LAST, inning DESC NULLS LAST,
        over_no DESC NULLS LAST, ball DESC NULLS LAST, bowler DESC NULLS LAST, runs DESC NULLS LAST,
        extras DESC NULLS LAST, umpire_note DESC NULLS LAST) AS rn
    FROM clean) WHERE rn = 1
)
SELECT b.bowler,
  CASE WHEN b.bowler IS NOT NULL THEN CAST(NULLIF(coalesce(m.m, 0), 0) AS BIGINT) END AS maiden_overs,
  CASE WHEN b.bowler IS NOT NULL THEN CAST(NULLIF(b.bnd, 0) AS BIGINT) END AS boundaries_conceded,
  CASE WHEN b.bowler IS NOT NULL THEN CAST(round(CAST(CAST(CAST(b.bat AS DOUBLE) / NULLIF(b.nd, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS economy_rate,
  CASE WHEN b.bowler IS NOT NULL THEN CAST(b.ext AS BIGINT) END AS total_extras,
  CASE WHEN b.bowler IS NOT NULL AND b.dots > 0 THEN CAST(b.dots AS BIGINT) END AS dot_balls_count,
  CASE WHEN b.bowler IS NOT NULL AND b.dots > 0 THEN CAST(b.n AS BIGINT) END AS total_balls_count,
  CASE WHEN b.bowler IS NOT NULL AND b.dots > 0 THEN CAST(round(CAST(CAST(b.dots / b.n * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS dot_ball_percentage
FROM (SELECT bowler, count(*) AS n, count(ball) AS nd, sum(runs) AS bat, sum(extras) AS ext,
        count(CASE WHEN runs = 0 THEN 1 END) AS dots, count(CASE WHEN runs IN (4, 6) THEN 1 END) AS bnd
      FROM latest GROUP BY bowler) b
LEFT JOIN (SELECT bowler, count(*) AS m FROM (
    SELECT match_id, inning, over_no, bowler, sum(runs) AS r FROM latest GROUP BY ALL) WHERE r = 0 GROUP BY bowler) m
  ON b.bowler IS NOT DISTINCT FROM m.bowler
