-- Versions valid at 2026-07-04 00:00.
SELECT current_team_id AS team_id, player_id, player_name, position
FROM player_versions
WHERE valid_from <= TIMESTAMP '2026-07-04 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-07-04 00:00:00')
