-- The chosen box score of every game (its usable fetch with the greatest path) and what was landed.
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
counts AS (SELECT game_pk, sum(CASE WHEN ok THEN 1 ELSE 0 END) AS valid_files,
                  sum(CASE WHEN ok THEN 0 ELSE 1 END) AS invalid_files FROM judged GROUP BY game_pk)
SELECT c.game_pk, c.path, c.fetched_at,
       CAST(json_extract(c.body, '$.teams.away.team.id') AS BIGINT) AS away_team_id,
       CAST(json_extract(c.body, '$.teams.home.team.id') AS BIGINT) AS home_team_id,
       CAST(len(coalesce(json_keys(c.body, '$.teams.away.players'), []))
            + len(coalesce(json_keys(c.body, '$.teams.home.players'), [])) AS INTEGER) AS player_entries,
       CAST(n.valid_files AS BIGINT) AS valid_files, CAST(n.invalid_files AS BIGINT) AS invalid_files
FROM chosen c JOIN counts n ON c.game_pk = n.game_pk
