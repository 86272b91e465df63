-- The team name of each batting line as named in that game.
WITH sides AS (
  SELECT game_pk, home_team_id AS team_id, home_team_name AS team_name, 0 AS side_rank FROM raw_games
  UNION ALL
  SELECT game_pk, away_team_id, away_team_name, 1 FROM raw_games),
names AS (
  SELECT game_pk, team_id, arg_min_null(team_name, (side_rank, team_name)) AS team_name
  FROM sides WHERE team_id IS NOT NULL GROUP BY game_pk, team_id)
SELECT b.game_pk, b.team_id, b.player_id, n.team_name
FROM raw_batting b LEFT JOIN names n ON b.game_pk = n.game_pk AND b.team_id = n.team_id
