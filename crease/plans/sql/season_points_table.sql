-- League table per season: results, points, net run rate and rank.
WITH played AS (
  SELECT DISTINCT match_key, season, team_1, team_2, winner FROM match_info
  WHERE match_key IS NOT NULL AND match_date IS NOT NULL AND ground IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL
), sides AS (
  SELECT match_key, season, winner, team_1 AS team FROM played
  UNION ALL SELECT match_key, season, winner, team_2 FROM played WHERE team_2 <> team_1
), results AS (
  SELECT season, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
    count(*) FILTER (winner IS NULL OR winner NOT IN (team, 'NONE')) AS lost, count(*) FILTER (winner = 'NONE') AS no_result
  FROM sides GROUP BY ALL
), balls AS (
  SELECT DISTINCT * FROM deliveries
  WHERE innings_order IS NOT NULL AND playing_batsman_team IS NOT NULL
    AND bowling_over BETWEEN 1 AND 20 AND delivery BETWEEN 1 AND 20
    AND batsman IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
), rates AS (
  SELECT s.season, s.team,
    6.0::DOUBLE * sum(runs_total) FILTER (playing_batsman_team = team)
      / nullif(count(*) FILTER (playing_batsman_team = team AND coalesce(extras_type, '') NOT IN ('wides', 'noballs')), 0)
    - 6.0::DOUBLE * sum(runs_total) FILTER (playing_batsman_team <> team)
      / nullif(count(*) FILTER (playing_batsman_team <> team AND coalesce(extras_type, '') NOT IN ('wides', 'noballs')), 0) AS net_run_rate
  FROM (SELECT DISTINCT match_key, season, team FROM sides) s JOIN balls USING (match_key) GROUP BY ALL
), league AS (
  SELECT r.*, 2 * won + no_result AS points, net_run_rate
  FROM results r LEFT JOIN rates n ON r.season IS NOT DISTINCT FROM n.season AND r.team = n.team
)
SELECT season, team, played, won, lost, no_result, points, net_run_rate,
  CAST(rank() OVER (PARTITION BY season ORDER BY points DESC, net_run_rate DESC NULLS LAST) AS INT) AS rank
FROM league
