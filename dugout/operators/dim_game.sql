-- Game dimension with date key and winning team.
SELECT game_pk, CAST(official_date AS DATE) AS game_date,
       CAST(strftime(CAST(official_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(season AS INTEGER) AS season, game_type, status,
       away_team_id, away_team_name, away_score, home_team_id, home_team_name, home_score,
       CASE WHEN home_score > away_score THEN home_team_id ELSE away_team_id END AS winning_team_id
FROM raw_games
