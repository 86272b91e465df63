-- Batting lines whose player id is missing.
SELECT game_pk, team_id, player_name, official_date FROM raw_batting WHERE player_id IS NULL
