-- A pitching line per player with a non-empty pitching block in each chosen box score.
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
       CAST(json_extract_string(p, '$.stats.pitching.blownSaves') AS INTEGER) AS blownSaves
FROM players WHERE len(coalesce(json_keys(p, '$.stats.pitching'), [])) > 0
