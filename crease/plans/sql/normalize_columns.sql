-- The feed with normalised column names (already normal on this feed).
SELECT * FROM ball_feed
