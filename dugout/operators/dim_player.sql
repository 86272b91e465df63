-- Dense surrogate keys over all history versions.
SELECT CAST(row_number() OVER (ORDER BY player_id, valid_from) AS BIGINT) AS player_key,
       player_id, player_name, current_team_id AS team_id, position, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM player_versions
