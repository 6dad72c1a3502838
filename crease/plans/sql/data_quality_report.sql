-- Rows that break each data-quality rule, per landing table.
WITH feed AS (
  SELECT *, CASE WHEN regexp_full_match(match_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(match_date, '%Y-%m-%d %H:%M:%S') END AS started FROM ball_feed
), checks AS (
  SELECT 'deliveries' AS table_name, [
    {'rule': 'valid_id', 'ok': match_key IS NOT NULL},
    {'rule': 'valid_innings_order', 'ok': innings_order IS NOT NULL},
    {'rule': 'valid_playing_team', 'ok': playing_batsman_team IS NOT NULL},
    {'rule': 'valid_bowling', 'ok': coalesce(bowling_over BETWEEN 1 AND 20, false)},
    {'rule': 'valid_delivery', 'ok': coalesce(delivery BETWEEN 1 AND 20, false)},
    {'rule': 'valid_batsman', 'ok': batsman IS NOT NULL},
    {'rule': 'valid_bowler', 'ok': bowler IS NOT NULL},
    {'rule': 'Valid_non_striker', 'ok': non_striker IS NOT NULL}] AS rules FROM deliveries
  UNION ALL
  SELECT 'batting', [{'rule': 'valid_match_key', 'ok': match_key IS NOT NULL}, {'rule': 'valid_match_no', 'ok': match_no IS NOT NULL}] FROM batting
  UNION ALL
  SELECT 'match_info', [
    {'rule': 'valid_match_key', 'ok': match_key IS NOT NULL},
    {'rule': 'valid_match_date', 'ok': match_date IS NOT NULL},
    {'rule': 'valid_ground', 'ok': ground IS NOT NULL},
    {'rule': 'valid_teams', 'ok': team_1 IS NOT NULL AND team_2 IS NOT NULL}] FROM match_info
  UNION ALL
  SELECT 'ball_feed', [{'rule': 'valid_Match_ID', 'ok': match_id IS NOT NULL}, {'rule': 'valid_match_date', 'ok': started IS NOT NULL}] FROM feed
), each_rule AS (
  SELECT table_name, len(list_filter(rules, lambda r: NOT r.ok)) = 0 AS passes, unnest(rules) AS r FROM checks
)
SELECT table_name, r.rule AS rule, CASE WHEN r.rule IN ('valid_id', 'valid_match_key') THEN 'fail' ELSE 'drop' END AS action,
  count(*) AS rows_checked, count(*) FILTER (NOT r.ok) AS rows_failed, count(*) FILTER (passes) AS rows_passing_all
FROM each_rule GROUP BY ALL
