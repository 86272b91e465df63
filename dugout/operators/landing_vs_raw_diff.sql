-- Games dated 2026-07-01..2026-08-15 on either side that differ between the landing zone and raw_games.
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
landed AS (
  SELECT game_pk, official_date, away_score, home_score
  FROM (SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY path DESC, date_index DESC, game_index DESC) AS rn
        FROM entries WHERE status = 'Final' AND game_type = 'R') WHERE rn = 1),
raw AS (SELECT DISTINCT game_pk, official_date, away_score, home_score FROM raw_games),
keys AS (
  SELECT game_pk FROM landed WHERE official_date BETWEEN '2026-07-01' AND '2026-08-15'
  UNION
  SELECT game_pk FROM raw WHERE official_date BETWEEN '2026-07-01' AND '2026-08-15'),
judged AS (
  SELECT k.game_pk,
         CASE WHEN NOT EXISTS (SELECT 1 FROM landed l WHERE l.game_pk IS NOT DISTINCT FROM k.game_pk) THEN 'only_raw'
              WHEN NOT EXISTS (SELECT 1 FROM raw r WHERE r.game_pk IS NOT DISTINCT FROM k.game_pk) THEN 'only_landed'
              WHEN EXISTS (SELECT 1 FROM raw r JOIN landed l ON r.game_pk = l.game_pk
                           WHERE r.game_pk IS NOT DISTINCT FROM k.game_pk
                             AND (r.official_date IS DISTINCT FROM l.official_date
                                  OR r.away_score IS DISTINCT FROM l.away_score
                                  OR r.home_score IS DISTINCT FROM l.home_score)) THEN 'changed' END AS diff
  FROM keys k)
SELECT game_pk, diff FROM judged WHERE diff IS NOT NULL
