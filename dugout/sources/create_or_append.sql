-- Raw games created by a first ingest run from the season start.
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
mark AS (SELECT '2026-03-01' AS start_date),
batch AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT e.*, row_number() OVER (PARTITION BY game_pk ORDER BY path DESC, date_index DESC, game_index DESC) AS rn
        FROM entries e, mark
        WHERE status = 'Final' AND game_type = 'R'
          AND official_date >= mark.start_date AND official_date <= '2026-10-01') WHERE rn = 1)
SELECT game_pk, official_date, season, game_type, status, away_team_id, away_team_name, away_score, home_team_id, home_team_name, home_score, TIMESTAMPTZ '2026-10-01 12:00:00+00' AS loaded_at FROM batch
