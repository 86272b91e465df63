-- Batting lines whose player has no history version at all.
SELECT game_pk, team_id, player_id FROM raw_batting b
WHERE player_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM player_versions v WHERE v.player_id = b.player_id)
