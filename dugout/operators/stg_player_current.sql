-- Name, team and position of each player's latest appearance.
WITH a AS (
  SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE) AS d, game_pk FROM raw_batting
  UNION ALL
  SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE), game_pk FROM raw_pitching),
r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id
            ORDER BY d DESC NULLS LAST, game_pk DESC NULLS LAST, team_id ASC NULLS LAST,
                     position ASC NULLS LAST, player_name ASC NULLS LAST) AS rn
  FROM a)
SELECT player_id, player_name, team_id AS current_team_id, position FROM r WHERE rn = 1
