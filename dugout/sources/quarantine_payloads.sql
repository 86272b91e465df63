-- Landed bodies that cannot be used, from both kinds of fetch, with the reason.
WITH files AS (
  SELECT 'schedule' AS source, path, fetched_at, body FROM schedule_files
  UNION ALL
  SELECT 'boxscore', path, fetched_at, body FROM boxscore_files),
judged AS (
  SELECT source, path, fetched_at,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN 'unparseable'
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'unparseable'
              WHEN len(list_filter(json_keys(body), lambda k: NOT list_contains(['messageNumber', 'message', 'timestamp', 'traceId'], k))) = 0
                THEN 'error_envelope' END AS reason
  FROM files)
SELECT source, path, fetched_at, reason FROM judged WHERE reason IS NOT NULL
