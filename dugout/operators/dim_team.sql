-- Distinct team id and name pairs from both sides of every game.
SELECT DISTINCT team_id, team_name FROM (
  SELECT away_team_id AS team_id, away_team_name AS team_name FROM raw_games
  UNION ALL
  SELECT home_team_id, home_team_name FROM raw_games)
