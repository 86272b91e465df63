-- Typed, renamed raw games.
SELECT game_pk, CAST(official_date AS DATE) AS game_date, CAST(season AS INTEGER) AS season,
       game_type, status, away_team_id, away_team_name, away_score,
       home_team_id, home_team_name, home_score, loaded_at
FROM raw_games
