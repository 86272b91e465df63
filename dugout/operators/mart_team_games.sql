-- Team 116's final games from its side.
WITH g AS (
  SELECT game_pk, CAST(official_date AS DATE) AS game_date, CAST(season AS INTEGER) AS season,
         home_team_id = 116 AS is_home,
         CASE WHEN home_team_id = 116 THEN away_team_name ELSE home_team_name END AS opponent,
         CASE WHEN home_team_id = 116 THEN home_score ELSE away_score END AS team_runs,
         CASE WHEN home_team_id = 116 THEN away_score ELSE home_score END AS opponent_runs
  FROM raw_games WHERE (home_team_id = 116 OR away_team_id = 116) AND status = 'Final')
SELECT game_pk, game_date, CAST(strftime(game_date, '%Y%m%d') AS INTEGER) AS date_key, opponent,
       CASE WHEN is_home THEN 'home' ELSE 'away' END AS home_away,
       team_runs, opponent_runs,
       CASE WHEN team_runs > opponent_runs THEN 1 ELSE 0 END AS is_win,
       team_runs - opponent_runs AS run_diff, CAST(116 AS BIGINT) AS team_id, season
FROM g
