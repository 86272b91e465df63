SELECT b.game_pk, CAST(b.official_date AS DATE) AS game_date, b.team_id, b.player_id,
       v.current_team_id AS known_team_id, v.position AS known_position, v.valid_from,
       b.team_id = v.current_team_id AS team_agrees
FROM raw_batting b LEFT JOIN LATERAL (
  SELECT * FROM player_versions p
  WHERE p.player_id = b.player_id AND p.valid_from <= CAST(CAST(b.official_date AS DATE) AS TIMESTAMP)
    AND (p.valid_to IS NULL OR CAST(CAST(b.official_date AS DATE) AS TIMESTAMP) < p.valid_to)
  ORDER BY p.valid_from DESC LIMIT 1) v ON true
