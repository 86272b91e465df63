WITH lines AS (
  SELECT 'raw_batting' AS table_name, game_pk, team_id, player_id, player_name, official_date FROM raw_batting
  UNION ALL
  SELECT 'raw_pitching', game_pk, team_id, player_id, player_name, official_date FROM raw_pitching),
named AS (SELECT *, left(official_date, 4) AS year, nullif(trim(player_name, ' '), '') AS name FROM lines),
ids AS (SELECT team_id, year, name, count(DISTINCT player_id) AS n, min(player_id) AS id FROM named GROUP BY ALL)
SELECT table_name, game_pk, team_id, player_name, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN id END AS player_id
FROM (SELECT * EXCLUDE (player_id) FROM named WHERE player_id IS NULL) LEFT JOIN ids USING (team_id, year, name)
