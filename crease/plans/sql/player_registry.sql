-- Every player once, spellings merged.
WITH seen AS (
  SELECT batsmen AS name, 'innings' AS role FROM batting
  UNION ALL SELECT batsman, 'faced' FROM deliveries
  UNION ALL SELECT bowler, 'bowled' FROM deliveries
  UNION ALL SELECT non_striker, 'partner' FROM deliveries
  UNION ALL SELECT player_of_match, 'award' FROM match_info
  UNION ALL SELECT bowler, 'live' FROM ball_feed
), tidied AS (
  SELECT *, regexp_replace(trim(name, ' '), ' +', ' ', 'g') AS tidy FROM seen WHERE trim(name, ' ') <> ''
), ranked AS (
  SELECT lower(tidy) AS player_key, tidy, row_number() OVER (PARTITION BY lower(tidy) ORDER BY count(*) DESC, tidy) AS place
  FROM tidied GROUP BY tidy
)
SELECT player_key, any_value(r.tidy) AS player_name, count(DISTINCT name) AS spellings, count(*) FILTER (role = 'innings') AS innings,
  count(*) FILTER (role = 'faced') AS balls_faced, count(*) FILTER (role = 'bowled') AS balls_bowled,
  count(*) FILTER (role = 'live') AS live_balls_bowled, count(*) FILTER (role = 'award') AS awards
FROM tidied t JOIN ranked r ON lower(t.tidy) = r.player_key AND r.place = 1 GROUP BY player_key
