-- History built by daily 12:00 snapshot runs from 2026-03-01 through 2026-08-16; each run sees lines dated before it.
WITH a AS (
  SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE) AS d, game_pk FROM raw_batting
  UNION ALL
  SELECT player_id, player_name, team_id, position, CAST(official_date AS DATE), game_pk FROM raw_pitching),
seen AS (
  SELECT *, greatest(d + 1, DATE '2026-03-01') AS run_date
  FROM a WHERE player_id IS NOT NULL AND d < DATE '2026-08-16'),
state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, run_date
              ORDER BY d DESC, game_pk DESC, team_id ASC NULLS LAST, position ASC NULLS LAST,
                       player_name ASC NULLS LAST) AS rn
    FROM seen) WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY run_date) AS k,
         lag(team_id) OVER (PARTITION BY player_id ORDER BY run_date) AS prev_team,
         lag(position) OVER (PARTITION BY player_id ORDER BY run_date) AS prev_pos
  FROM state),
opened AS (
  SELECT player_id, player_name, team_id, position, CAST(run_date AS TIMESTAMP) + INTERVAL 12 HOUR AS valid_from
  FROM marked
  WHERE k = 1 OR prev_team IS DISTINCT FROM team_id OR prev_pos IS DISTINCT FROM position)
SELECT player_id, player_name, team_id AS current_team_id, position, valid_from,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to
FROM opened
