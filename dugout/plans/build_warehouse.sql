-- Model statuses of a warehouse build (team 116, snapshot run 2026-10-01 12:00): a model is built when every
-- model it reads was built and passed all of its checks; a relationship check whose parent is skipped fails.
WITH stg_games AS (
  SELECT game_pk, CAST(official_date AS DATE) AS game_date, away_team_id, away_team_name, home_team_id, home_team_name
  FROM raw_games),
dim_team AS (
  SELECT DISTINCT team_id, team_name FROM (
    SELECT away_team_id AS team_id, away_team_name AS team_name FROM raw_games
    UNION ALL SELECT home_team_id, home_team_name FROM raw_games)),
b AS (SELECT min(game_date) AS lo, max(game_date) AS hi FROM stg_games),
dim_date AS (
  SELECT CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_key
  FROM b, unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
  WHERE b.lo IS NOT NULL),
fact_batting AS (
  SELECT game_pk, CAST(strftime(CAST(official_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key, team_id, player_id
  FROM raw_batting),
fact_pitching AS (
  SELECT game_pk, CAST(strftime(CAST(official_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key, team_id, player_id
  FROM raw_pitching),
a AS (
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
  SELECT op.player_id AS o_id, op.player_name AS o_name, cur.player_id AS c_id, cur.player_name AS c_name,
         op.player_id IS NULL AS is_new,
         cur.player_id IS NOT NULL AND op.player_id IS NOT NULL
           AND (op.current_team_id IS DISTINCT FROM cur.current_team_id
                OR op.position IS DISTINCT FROM cur.position) AS changed
  FROM op FULL OUTER JOIN cur ON op.player_id = cur.player_id),
dim_player AS (
  SELECT v.player_id, v.player_name FROM player_versions v LEFT JOIN lo ON v.player_id IS NOT DISTINCT FROM lo.player_id
  WHERE v.valid_to IS NOT NULL OR v.valid_from <> lo.lf
  UNION ALL SELECT o_id, o_name FROM j WHERE NOT is_new
  UNION ALL SELECT c_id, c_name FROM j WHERE is_new OR changed),
mart_bat AS (SELECT player_id FROM raw_batting WHERE team_id = 116 GROUP BY player_id),
mart_pit AS (SELECT player_id FROM raw_pitching WHERE team_id = 116 GROUP BY player_id),
checks AS (
  SELECT 'stg_games' AS model, 'not_null' AS check_type, 'game_pk' AS column_name,
         (SELECT count(*) FROM stg_games WHERE game_pk IS NULL) AS failures
  UNION ALL SELECT 'stg_games', 'not_null', 'game_date', (SELECT count(*) FROM stg_games WHERE game_date IS NULL)
  UNION ALL SELECT 'stg_games', 'unique', 'game_pk',
         (SELECT count(*) FROM (SELECT game_pk FROM stg_games WHERE game_pk IS NOT NULL GROUP BY game_pk HAVING count(*) > 1))
  UNION ALL SELECT 'stg_batting', 'not_null', 'game_pk', (SELECT count(*) FROM raw_batting WHERE game_pk IS NULL)
  UNION ALL SELECT 'stg_batting', 'not_null', 'player_id', (SELECT count(*) FROM raw_batting WHERE player_id IS NULL)
  UNION ALL SELECT 'stg_pitching', 'not_null', 'game_pk', (SELECT count(*) FROM raw_pitching WHERE game_pk IS NULL)
  UNION ALL SELECT 'stg_pitching', 'not_null', 'player_id', (SELECT count(*) FROM raw_pitching WHERE player_id IS NULL)
  UNION ALL SELECT 'dim_team', 'not_null', 'team_id', (SELECT count(*) FROM dim_team WHERE team_id IS NULL)
  UNION ALL SELECT 'dim_team', 'not_null', 'team_name', (SELECT count(*) FROM dim_team WHERE team_name IS NULL)
  UNION ALL SELECT 'dim_team', 'unique', 'team_id',
         (SELECT count(*) FROM (SELECT team_id FROM dim_team WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'not_null', 'date_key', (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
  UNION ALL SELECT 'dim_date', 'unique', 'date_key',
         (SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY date_key HAVING count(*) > 1))
  UNION ALL SELECT 'dim_game', 'not_null', 'game_pk', (SELECT count(*) FROM stg_games WHERE game_pk IS NULL)
  UNION ALL SELECT 'dim_game', 'unique', 'game_pk',
         (SELECT count(*) FROM (SELECT game_pk FROM stg_games WHERE game_pk IS NOT NULL GROUP BY game_pk HAVING count(*) > 1))
  UNION ALL SELECT 'dim_player', 'not_null', 'player_key', 0
  UNION ALL SELECT 'dim_player', 'not_null', 'player_id', (SELECT count(*) FROM dim_player WHERE player_id IS NULL)
  UNION ALL SELECT 'dim_player', 'not_null', 'player_name', (SELECT count(*) FROM dim_player WHERE player_name IS NULL)
  UNION ALL SELECT 'dim_player', 'unique', 'player_key', 0
  UNION ALL SELECT 'fact_batting', 'not_null', 'game_pk', (SELECT count(*) FROM fact_batting WHERE game_pk IS NULL)
  UNION ALL SELECT 'fact_batting', 'not_null', 'player_id', (SELECT count(*) FROM fact_batting WHERE player_id IS NULL)
  UNION ALL SELECT 'fact_batting', 'relationships', 'game_pk', (SELECT count(*) FROM fact_batting f
         WHERE game_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_games p WHERE p.game_pk = f.game_pk))
  UNION ALL SELECT 'fact_batting', 'relationships', 'date_key', (SELECT count(*) FROM fact_batting f
         WHERE date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_key = f.date_key))
  UNION ALL SELECT 'fact_batting', 'relationships', 'team_id', (SELECT count(*) FROM fact_batting f
         WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_team p WHERE p.team_id = f.team_id))
  UNION ALL SELECT 'fact_batting', 'relationships', 'player_id', (SELECT count(*) FROM fact_batting f
         WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_player p WHERE p.player_id = f.player_id))
  UNION ALL SELECT 'fact_pitching', 'not_null', 'game_pk', (SELECT count(*) FROM fact_pitching WHERE game_pk IS NULL)
  UNION ALL SELECT 'fact_pitching', 'not_null', 'player_id', (SELECT count(*) FROM fact_pitching WHERE player_id IS NULL)
  UNION ALL SELECT 'fact_pitching', 'relationships', 'game_pk', (SELECT count(*) FROM fact_pitching f
         WHERE game_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_games p WHERE p.game_pk = f.game_pk))
  UNION ALL SELECT 'fact_pitching', 'relationships', 'date_key', (SELECT count(*) FROM fact_pitching f
         WHERE date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_key = f.date_key))
  UNION ALL SELECT 'fact_pitching', 'relationships', 'team_id', (SELECT count(*) FROM fact_pitching f
         WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_team p WHERE p.team_id = f.team_id))
  UNION ALL SELECT 'fact_pitching', 'relationships', 'player_id', (SELECT count(*) FROM fact_pitching f
         WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_player p WHERE p.player_id = f.player_id))
  UNION ALL SELECT 'mart_batting_season', 'not_null', 'player_id', (SELECT count(*) FROM mart_bat WHERE player_id IS NULL)
  UNION ALL SELECT 'mart_batting_season', 'unique', 'player_id', 0
  UNION ALL SELECT 'mart_batting_season', 'relationships', 'player_id', (SELECT count(*) FROM mart_bat m
         WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_player p WHERE p.player_id = m.player_id))
  UNION ALL SELECT 'mart_pitching_season', 'not_null', 'player_id', (SELECT count(*) FROM mart_pit WHERE player_id IS NULL)
  UNION ALL SELECT 'mart_pitching_season', 'unique', 'player_id', 0
  UNION ALL SELECT 'mart_pitching_season', 'relationships', 'player_id', (SELECT count(*) FROM mart_pit m
         WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_player p WHERE p.player_id = m.player_id))),
clean AS (
  SELECT
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'stg_games') AS stg_games,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'stg_batting') AS stg_batting,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'stg_pitching') AS stg_pitching,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'dim_team') AS dim_team,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'dim_date') AS dim_date,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'dim_game') AS dim_game,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'dim_player') AS dim_player,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'fact_batting' AND check_type <> 'relationships') AS fact_batting_own,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'fact_batting' AND check_type = 'relationships') AS fact_batting_rel,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'fact_pitching' AND check_type <> 'relationships') AS fact_pitching_own,
    (SELECT bool_and(failures = 0) FROM checks WHERE model = 'fact_pitching' AND check_type = 'relationships') AS fact_pitching_rel),
built AS (
  SELECT c.*,
         true AS b_stg_games, true AS b_stg_batting, true AS b_stg_pitching,
         c.stg_games AS b_dims,
         c.stg_batting AS b_fact_batting, c.stg_pitching AS b_fact_pitching,
         c.stg_batting AND c.stg_pitching AS b_player_chain
  FROM clean c),
status AS (
  SELECT *,
         -- dim_game, dim_date, dim_team and dim_player must all be built for the fact relationship checks to run
         b_dims AND b_player_chain AS b_parents_ok,
         b_dims AND dim_game AS b_team_games
  FROM built),
final AS (
  SELECT *,
         b_fact_batting AND fact_batting_own AND b_parents_ok AND fact_batting_rel AND dim_game AND dim_date
           AND dim_team AND dim_player AS b_mart_batting,
         b_fact_pitching AND fact_pitching_own AND b_parents_ok AND fact_pitching_rel AND dim_game AND dim_date
           AND dim_team AND dim_player AS b_mart_pitching
  FROM status),
counts AS (
  SELECT
    (SELECT count(*) FROM raw_games) AS n_games,
    (SELECT count(*) FROM raw_batting) AS n_batting,
    (SELECT count(*) FROM raw_pitching) AS n_pitching,
    (SELECT count(*) FROM dim_team) AS n_team,
    (SELECT count(*) FROM dim_date) AS n_date,
    (SELECT count(*) FROM raw_games WHERE (home_team_id = 116 OR away_team_id = 116) AND status = 'Final') AS n_team_games,
    (SELECT count(*) FROM (SELECT DISTINCT player_id FROM a)) AS n_current,
    (SELECT count(*) FROM dim_player) AS n_history,
    (SELECT count(*) FROM mart_bat) AS n_mart_bat,
    (SELECT count(*) FROM mart_pit) AS n_mart_pit)
SELECT m.model, CASE WHEN m.ok THEN 'built' ELSE 'skipped' END AS status,
       CAST(CASE WHEN m.ok THEN m.n END AS BIGINT) AS rows
FROM final f, counts n, LATERAL (VALUES
  ('stg_games', true, n.n_games), ('stg_batting', true, n.n_batting), ('stg_pitching', true, n.n_pitching),
  ('dim_team', f.b_dims, n.n_team), ('dim_date', f.b_dims, n.n_date), ('dim_game', f.b_dims, n.n_games),
  ('mart_team_games', f.b_team_games, n.n_team_games),
  ('fact_batting', f.b_fact_batting, n.n_batting), ('fact_pitching', f.b_fact_pitching, n.n_pitching),
  ('stg_player_current', f.b_player_chain, n.n_current), ('player_snapshot', f.b_player_chain, n.n_history),
  ('dim_player', f.b_player_chain, n.n_history),
  ('mart_batting_season', f.b_mart_batting, n.n_mart_bat), ('mart_pitching_season', f.b_mart_pitching, n.n_mart_pit)
) AS m(model, ok, n)
