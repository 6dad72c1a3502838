-- Matches, wins, losses and no-result matches per team and season.
WITH silver AS (
  SELECT match_key, season, team_1, team_2, NULLIF(winner, 'NONE') AS winner
  FROM (SELECT DISTINCT * FROM match_info
        WHERE match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL)
), once AS (
  SELECT * FROM silver
  QUALIFY match_key IS NULL OR row_number() OVER (PARTITION BY match_key ORDER BY season DESC NULLS LAST, team_1 DESC NULLS LAST, team_2 DESC NULLS LAST, winner DESC NULLS LAST) = 1
), sides AS (
  SELECT season, winner, team_1 AS team, team_2 AS opponent FROM once
  UNION ALL SELECT season, winner, team_2, team_1 FROM once
)
SELECT season, team, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(CASE WHEN winner = team THEN 1 END) AS BIGINT) AS wins,
  CAST(count(CASE WHEN winner = opponent THEN 1 END) AS BIGINT) AS losses,
  CAST(count(CASE WHEN winner IS NULL THEN 1 END) AS BIGINT) AS no_result
FROM sides GROUP BY season, team
