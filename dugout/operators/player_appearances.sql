-- Batting and pitching appearances together.
SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE) AS game_date, game_pk FROM raw_batting
UNION ALL
SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE) AS game_date, game_pk FROM raw_pitching
