-- The latest clean event per ball by processing time.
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
SELECT * FROM latest
