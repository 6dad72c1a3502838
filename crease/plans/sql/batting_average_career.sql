-- Career runs, innings and runs per innings per player.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL)
SELECT batsmen, career_runs, career_matches,
  CAST(round(CAST(CAST(CAST(career_runs AS DOUBLE) / career_matches AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS career_batting_average
FROM (SELECT batsmen, CAST(sum(R) AS BIGINT) AS career_runs, CAST(count(*) AS BIGINT) AS career_matches
      FROM silver GROUP BY batsmen)
ORDER BY career_runs DESC NULLS LAST, batsmen
