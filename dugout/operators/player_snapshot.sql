-- One snapshot run at 2026-10-01 12:00 over the current player states.
WITH a AS (
  SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE) AS d, game_pk FROM raw_batting
  UNION ALL
  SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE), game_pk FROM raw_pitching),
r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id
            ORDER BY d DESC NULLS LAST, game_pk DESC NULLS LAST, team_id ASC NULLS LAST,
                     position ASC NULLS LAST, player_name ASC NULLS LAST) AS rn
  FROM a WHERE player_id IS NOT NULL),
cur AS (SELECT player_id, player_name, team_id AS current_team_id, position FROM r WHERE rn = 1),
lo AS (SELECT player_id, max(valid_from) AS lf FROM player_versions WHERE valid_to IS NULL GROUP BY player_id),
op AS (SELECT v.* FROM player_versions v JOIN lo ON v.player_id IS NOT DISTINCT FROM lo.player_id
       AND v.valid_from = lo.lf WHERE v.valid_to IS NULL),
j AS (
  SELECT op.player_id AS o_id, op.player_name AS o_name, op.current_team_id AS o_team, op.position AS o_pos,
         op.valid_from AS o_from, cur.player_id AS c_id, cur.player_name AS c_name,
         cur.current_team_id AS c_team, cur.position AS c_pos,
         op.player_id IS NULL AS is_new,
         cur.player_id IS NOT NULL AND op.player_id IS NOT NULL
           AND (op.current_team_id IS DISTINCT FROM cur.current_team_id
                OR op.position IS DISTINCT FROM cur.position) AS changed
  FROM op FULL OUTER JOIN cur ON op.player_id = cur.player_id)
SELECT v.player_id, v.player_name, v.current_team_id, v.position, v.valid_from, v.valid_to
FROM player_versions v LEFT JOIN lo ON v.player_id IS NOT DISTINCT FROM lo.player_id
WHERE v.valid_to IS NOT NULL OR v.valid_from <> lo.lf
UNION ALL
SELECT o_id, o_name, o_team, o_pos, o_from,
       CASE WHEN changed THEN TIMESTAMP '2026-10-01 12:00:00' END
FROM j WHERE NOT is_new
UNION ALL
SELECT c_id, c_name, c_team, c_pos, TIMESTAMP '2026-10-01 12:00:00', CAST(NULL AS TIMESTAMP)
FROM j WHERE is_new OR changed
