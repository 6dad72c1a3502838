-- Batting rows with both filters set to all.
SELECT * FROM batting
