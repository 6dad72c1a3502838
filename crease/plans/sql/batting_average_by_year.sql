-- Runs, innings and runs per innings per player and calendar year.
WITH silver AS (SELECT * FROM batting WHERE match_no IS NOT NULL)
SELECT batsmen, Year, total_runs, total_matches,
  CAST(round(CAST(CAST(CAST(total_runs AS DOUBLE) / total_matches AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS batting_average
FROM (SELECT batsmen, CAST(year(match_date) AS INT) AS Year, CAST(sum(R) AS BIGINT) AS total_runs,
        CAST(count(*) AS BIGINT) AS total_matches
      FROM silver GROUP BY batsmen, year(match_date))
