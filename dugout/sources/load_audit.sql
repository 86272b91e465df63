-- What one ingest run loads and replaces per raw table.
WITH usable AS (
  SELECT path, body FROM schedule_files
  WHERE CASE WHEN NOT coalesce(json_valid(body), false) THEN false
             WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN false
             ELSE len(list_filter(json_keys(body), lambda k: NOT list_contains(['messageNumber', 'message', 'timestamp', 'traceId'], k))) > 0 END),
d AS (SELECT path, body, unnest(range(CAST(coalesce(json_array_length(body, '$.dates'), 0) AS BIGINT))) AS di FROM usable),
g AS (SELECT path, body, di,
             unnest(range(CAST(coalesce(json_array_length(body, '$.dates[' || di || '].games'), 0) AS BIGINT))) AS gi
      FROM d),
e AS (SELECT path, di, gi, json_extract(body, '$.dates[' || di || '].games[' || gi || ']') AS j FROM g),
entries AS (
SELECT path, CAST(di AS INTEGER) AS date_index, CAST(gi AS INTEGER) AS game_index,
       CAST(json_extract(j, '$.gamePk') AS BIGINT) AS game_pk,
       json_extract_string(j, '$.officialDate') AS official_date,
       json_extract_string(j, '$.season') AS season,
       json_extract_string(j, '$.gameType') AS game_type,
       json_extract_string(j, '$.status.detailedState') AS status,
       CAST(json_extract(j, '$.teams.away.team.id') AS BIGINT) AS away_team_id,
       json_extract_string(j, '$.teams.away.team.name') AS away_team_name,
       CAST(json_extract(j, '$.teams.away.score') AS INTEGER) AS away_score,
       CAST(json_extract(j, '$.teams.home.team.id') AS BIGINT) AS home_team_id,
       json_extract_string(j, '$.teams.home.team.name') AS home_team_name,
       CAST(json_extract(j, '$.teams.home.score') AS INTEGER) AS home_score
FROM e),
mark AS (SELECT coalesce((SELECT max(official_date) FROM raw_games), '2026-03-01') AS start_date),
batch AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT e.*, row_number() OVER (PARTITION BY game_pk ORDER BY path DESC, date_index DESC, game_index DESC) AS rn
        FROM entries e, mark
        WHERE status = 'Final' AND game_type = 'R'
          AND official_date >= mark.start_date AND official_date <= '2026-10-01') WHERE rn = 1),
judged AS (
  SELECT game_pk, path, fetched_at, body,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN false
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN false
              ELSE len(list_filter(json_keys(body), lambda k: NOT list_contains(['messageNumber', 'message', 'timestamp', 'traceId'], k))) > 0 END AS ok
  FROM boxscore_files WHERE game_pk IN (SELECT game_pk FROM batch)),
chosen AS (
  SELECT game_pk, path, fetched_at, body
  FROM (SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY path DESC) AS rn FROM judged WHERE ok)
  WHERE rn = 1),
sides AS (
  SELECT game_pk, side, json_extract(body, '$.teams.' || side) AS s
  FROM chosen, (SELECT unnest(['home', 'away']) AS side)),
roster AS (
  SELECT game_pk, side, CAST(json_extract(s, '$.team.id') AS BIGINT) AS team_id,
         unnest(coalesce(json_keys(s, '$.players'), [])) AS entry_key, s
  FROM sides),
players AS (
  SELECT game_pk, side, team_id, entry_key, json_extract(s, '$.players."' || entry_key || '"') AS p FROM roster),
bat_lines AS (
  SELECT pl.game_pk, b.official_date, pl.team_id, CAST(json_extract(p, '$.person.id') AS BIGINT) AS player_id,
         json_extract_string(p, '$.person.fullName') AS player_name,
         json_extract_string(p, '$.position.abbreviation') AS position,
         json_extract_string(p, '$.battingOrder') AS batting_order,
         CAST(json_extract_string(p, '$.stats.batting.atBats') AS INTEGER) AS atBats,
         CAST(json_extract_string(p, '$.stats.batting.runs') AS INTEGER) AS runs,
         CAST(json_extract_string(p, '$.stats.batting.hits') AS INTEGER) AS hits,
         CAST(json_extract_string(p, '$.stats.batting.doubles') AS INTEGER) AS doubles,
         CAST(json_extract_string(p, '$.stats.batting.triples') AS INTEGER) AS triples,
         CAST(json_extract_string(p, '$.stats.batting.homeRuns') AS INTEGER) AS homeRuns,
         CAST(json_extract_string(p, '$.stats.batting.rbi') AS INTEGER) AS rbi,
         CAST(json_extract_string(p, '$.stats.batting.baseOnBalls') AS INTEGER) AS baseOnBalls,
         CAST(json_extract_string(p, '$.stats.batting.intentionalWalks') AS INTEGER) AS intentionalWalks,
         CAST(json_extract_string(p, '$.stats.batting.strikeOuts') AS INTEGER) AS strikeOuts,
         CAST(json_extract_string(p, '$.stats.batting.hitByPitch') AS INTEGER) AS hitByPitch,
         CAST(json_extract_string(p, '$.stats.batting.stolenBases') AS INTEGER) AS stolenBases,
         CAST(json_extract_string(p, '$.stats.batting.caughtStealing') AS INTEGER) AS caughtStealing,
         CAST(json_extract_string(p, '$.stats.batting.groundIntoDoublePlay') AS INTEGER) AS groundIntoDoublePlay,
         CAST(json_extract_string(p, '$.stats.batting.plateAppearances') AS INTEGER) AS plateAppearances,
         CAST(json_extract_string(p, '$.stats.batting.totalBases') AS INTEGER) AS totalBases,
         CAST(json_extract_string(p, '$.stats.batting.leftOnBase') AS INTEGER) AS leftOnBase,
         CAST(json_extract_string(p, '$.stats.batting.sacBunts') AS INTEGER) AS sacBunts,
         CAST(json_extract_string(p, '$.stats.batting.sacFlies') AS INTEGER) AS sacFlies,
         TIMESTAMPTZ '2026-10-01 12:00:00+00' AS loaded_at
  FROM players pl JOIN batch b ON pl.game_pk = b.game_pk
  WHERE len(coalesce(json_keys(p, '$.stats.batting'), [])) > 0),
judged2 AS (
  SELECT game_pk, path, fetched_at, body,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN false
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN false
              ELSE len(list_filter(json_keys(body), lambda k: NOT list_contains(['messageNumber', 'message', 'timestamp', 'traceId'], k))) > 0 END AS ok
  FROM boxscore_files WHERE game_pk IN (SELECT game_pk FROM batch)),
chosen2 AS (
  SELECT game_pk, path, fetched_at, body
  FROM (SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY path DESC) AS rn FROM judged2 WHERE ok)
  WHERE rn = 1),
sides2 AS (
  SELECT game_pk, side, json_extract(body, '$.teams.' || side) AS s
  FROM chosen2, (SELECT unnest(['home', 'away']) AS side)),
roster2 AS (
  SELECT game_pk, side, CAST(json_extract(s, '$.team.id') AS BIGINT) AS team_id,
         unnest(coalesce(json_keys(s, '$.players'), [])) AS entry_key, s
  FROM sides2),
players2 AS (
  SELECT game_pk, side, team_id, entry_key, json_extract(s, '$.players."' || entry_key || '"') AS p FROM roster2),
pit_lines AS (
  SELECT pl.game_pk, b.official_date, pl.team_id, CAST(json_extract(p, '$.person.id') AS BIGINT) AS player_id,
         json_extract_string(p, '$.person.fullName') AS player_name,
         json_extract_string(p, '$.position.abbreviation') AS position,
         json_extract_string(p, '$.stats.pitching.inningsPitched') AS inningsPitched,
         CAST(json_extract_string(p, '$.stats.pitching.hits') AS INTEGER) AS hits,
         CAST(json_extract_string(p, '$.stats.pitching.runs') AS INTEGER) AS runs,
         CAST(json_extract_string(p, '$.stats.pitching.earnedRuns') AS INTEGER) AS earnedRuns,
         CAST(json_extract_string(p, '$.stats.pitching.homeRuns') AS INTEGER) AS homeRuns,
         CAST(json_extract_string(p, '$.stats.pitching.baseOnBalls') AS INTEGER) AS baseOnBalls,
         CAST(json_extract_string(p, '$.stats.pitching.intentionalWalks') AS INTEGER) AS intentionalWalks,
         CAST(json_extract_string(p, '$.stats.pitching.strikeOuts') AS INTEGER) AS strikeOuts,
         CAST(json_extract_string(p, '$.stats.pitching.hitByPitch') AS INTEGER) AS hitByPitch,
         CAST(json_extract_string(p, '$.stats.pitching.battersFaced') AS INTEGER) AS battersFaced,
         CAST(json_extract_string(p, '$.stats.pitching.numberOfPitches') AS INTEGER) AS numberOfPitches,
         CAST(json_extract_string(p, '$.stats.pitching.strikes') AS INTEGER) AS strikes,
         CAST(json_extract_string(p, '$.stats.pitching.balls') AS INTEGER) AS balls,
         CAST(json_extract_string(p, '$.stats.pitching.wins') AS INTEGER) AS wins,
         CAST(json_extract_string(p, '$.stats.pitching.losses') AS INTEGER) AS losses,
         CAST(json_extract_string(p, '$.stats.pitching.saves') AS INTEGER) AS saves,
         CAST(json_extract_string(p, '$.stats.pitching.holds') AS INTEGER) AS holds,
         CAST(json_extract_string(p, '$.stats.pitching.blownSaves') AS INTEGER) AS blownSaves,
         TIMESTAMPTZ '2026-10-01 12:00:00+00' AS loaded_at
  FROM players2 pl JOIN batch b ON pl.game_pk = b.game_pk
  WHERE len(coalesce(json_keys(p, '$.stats.pitching'), [])) > 0)
SELECT 'games' AS table_name, CAST((SELECT count(*) FROM batch) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(DISTINCT game_pk) FROM batch) AS BIGINT) AS games_loaded,
       CAST((SELECT count(*) FROM raw_games WHERE game_pk IN (SELECT game_pk FROM batch)) AS BIGINT) AS rows_replaced,
       TIMESTAMPTZ '2026-10-01 12:00:00+00' AS loaded_at
UNION ALL
SELECT 'batting', CAST((SELECT count(*) FROM bat_lines) AS BIGINT), CAST((SELECT count(DISTINCT game_pk) FROM bat_lines) AS BIGINT),
       CAST((SELECT count(*) FROM raw_batting WHERE game_pk IN (SELECT game_pk FROM bat_lines)) AS BIGINT), TIMESTAMPTZ '2026-10-01 12:00:00+00'
UNION ALL
SELECT 'pitching', CAST((SELECT count(*) FROM pit_lines) AS BIGINT), CAST((SELECT count(DISTINCT game_pk) FROM pit_lines) AS BIGINT),
       CAST((SELECT count(*) FROM raw_pitching WHERE game_pk IN (SELECT game_pk FROM pit_lines)) AS BIGINT), TIMESTAMPTZ '2026-10-01 12:00:00+00'
