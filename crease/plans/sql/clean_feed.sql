-- Feed events with a match id and a valid match start time.
WITH clean AS (
  SELECT match_id, try_strptime(match_date, '%Y-%m-%d %H:%M:%S') AS match_date, inning, over_no, ball, bowler,
    runs, extras, event_processed_utc_time, partition_id, event_enqueued_utc_time, umpire_note
  FROM ball_feed
  WHERE match_id IS NOT NULL AND try_strptime(match_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT * FROM clean
