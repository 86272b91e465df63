-- Each batting line with its player's current name.
WITH cur AS (
  SELECT player_id, arg_max_null(player_name, valid_from) AS current_name
  FROM player_versions WHERE valid_to IS NULL AND player_id IS NOT NULL GROUP BY player_id)
SELECT b.game_pk, b.team_id, b.player_id, cur.current_name
FROM raw_batting b LEFT JOIN cur ON b.player_id = cur.player_id
