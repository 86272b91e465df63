-- A batting line per player with a non-empty batting block in each chosen box score.
WITH judged AS (
  SELECT game_pk, path, fetched_at, body,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN false
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN false
              ELSE len(list_filter(json_keys(body), lambda k: NOT list_contains(['messageNumber', 'message', 'timestamp', 'traceId'], k))) > 0 END AS ok
  FROM boxscore_files),
chosen AS (
  SELECT game_pk, path, fetched_at, body
  FROM (SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY path DESC) AS rn FROM judged WHERE ok)
  WHERE rn = 1),
sides AS (
  SELECT game_pk, side, json_extract(body, '$.teams.' || side) AS s
  FROM chosen, (SELECT unnest(['home', 'away']) AS side)),
entries AS (
  SELECT game_pk, side, CAST(json_extract(s, '$.team.id') AS BIGINT) AS team_id,
         unnest(coalesce(json_keys(s, '$.players'), [])) AS entry_key, s
  FROM sides),
players AS (
  SELECT game_pk, side, team_id, entry_key, json_extract(s, '$.players."' || entry_key || '"') AS p FROM entries)
SELECT game_pk, team_id, CAST(json_extract(p, '$.person.id') AS BIGINT) AS player_id,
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
       CAST(json_extract_string(p, '$.stats.batting.sacFlies') AS INTEGER) AS sacFlies
FROM players WHERE len(coalesce(json_keys(p, '$.stats.batting'), [])) > 0
