-- Every roster entry of both sides of each chosen box score.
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
SELECT game_pk, side, entry_key, team_id,
       CAST(json_extract(p, '$.person.id') AS BIGINT) AS player_id,
       json_extract_string(p, '$.person.fullName') AS player_name,
       json_extract_string(p, '$.position.abbreviation') AS position,
       json_extract_string(p, '$.battingOrder') AS batting_order,
       len(coalesce(json_keys(p, '$.stats.batting'), [])) > 0 AS has_batting,
       len(coalesce(json_keys(p, '$.stats.pitching'), [])) > 0 AS has_pitching
FROM players
