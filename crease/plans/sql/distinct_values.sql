-- Each distinct bowler value of the raw deliveries once.
SELECT DISTINCT bowler FROM deliveries
