-- Team 116's game log.
WITH g AS (
  SELECT game_pk, CAST(official_date AS DATE) AS game_date, loaded_at,
         CASE WHEN home_team_id = 116 THEN away_team_name ELSE home_team_name END AS opponent,
         CASE WHEN home_team_id = 116 THEN home_score ELSE away_score END AS tr,
         CASE WHEN home_team_id = 116 THEN away_score ELSE home_score END AS orr
  FROM raw_games WHERE (home_team_id = 116 OR away_team_id = 116) AND status = 'Final')
SELECT CAST(row_number() OVER (ORDER BY game_date, game_pk, loaded_at) AS INTEGER) AS row_no, game_pk, game_date, opponent,
       CASE WHEN tr > orr THEN 'W' ELSE 'L' END AS result,
       CAST(tr AS VARCHAR) || '-' || CAST(orr AS VARCHAR) AS score
FROM g
