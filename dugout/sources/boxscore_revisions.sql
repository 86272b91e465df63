-- Batting statistics that differ between successive usable box-score fetches of a game.
WITH judged AS (
  SELECT game_pk, path, body,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN false
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN false
              ELSE len(list_filter(json_keys(body), lambda k: NOT list_contains(['messageNumber', 'message', 'timestamp', 'traceId'], k))) > 0 END AS ok
  FROM boxscore_files),
bodies AS (
  SELECT game_pk, path, body, row_number() OVER (PARTITION BY game_pk ORDER BY path) AS seq FROM judged WHERE ok),
sides AS (
  SELECT game_pk, path, seq, json_extract(body, '$.teams.' || side) AS s
  FROM bodies, (SELECT unnest(['home', 'away']) AS side)),
roster AS (SELECT game_pk, path, seq, s, unnest(coalesce(json_keys(s, '$.players'), [])) AS entry_key FROM sides),
players AS (SELECT game_pk, path, seq, json_extract(s, '$.players."' || entry_key || '"') AS p FROM roster),
flat AS (
  SELECT game_pk, path, seq, CAST(json_extract(p, '$.person.id') AS BIGINT) AS player_id,
         min({'atBats': CAST(json_extract_string(p, '$.stats.batting.atBats') AS INTEGER), 'runs': CAST(json_extract_string(p, '$.stats.batting.runs') AS INTEGER), 'hits': CAST(json_extract_string(p, '$.stats.batting.hits') AS INTEGER), 'doubles': CAST(json_extract_string(p, '$.stats.batting.doubles') AS INTEGER), 'triples': CAST(json_extract_string(p, '$.stats.batting.triples') AS INTEGER), 'homeRuns': CAST(json_extract_string(p, '$.stats.batting.homeRuns') AS INTEGER), 'rbi': CAST(json_extract_string(p, '$.stats.batting.rbi') AS INTEGER), 'baseOnBalls': CAST(json_extract_string(p, '$.stats.batting.baseOnBalls') AS INTEGER), 'strikeOuts': CAST(json_extract_string(p, '$.stats.batting.strikeOuts') AS INTEGER), 'totalBases': CAST(json_extract_string(p, '$.stats.batting.totalBases') AS INTEGER)}) AS s
  FROM players
  WHERE len(coalesce(json_keys(p, '$.stats.batting'), [])) > 0 AND json_extract(p, '$.person.id') IS NOT NULL
    AND json_type(json_extract(p, '$.person.id')) <> 'NULL'
  GROUP BY game_pk, path, seq, CAST(json_extract(p, '$.person.id') AS BIGINT)),
pairs AS (
  SELECT n.game_pk, n.path, n.player_id,
         unnest([{'stat': 'atBats', 'old_value': o.s.atBats, 'new_value': n.s.atBats},
         {'stat': 'runs', 'old_value': o.s.runs, 'new_value': n.s.runs},
         {'stat': 'hits', 'old_value': o.s.hits, 'new_value': n.s.hits},
         {'stat': 'doubles', 'old_value': o.s.doubles, 'new_value': n.s.doubles},
         {'stat': 'triples', 'old_value': o.s.triples, 'new_value': n.s.triples},
         {'stat': 'homeRuns', 'old_value': o.s.homeRuns, 'new_value': n.s.homeRuns},
         {'stat': 'rbi', 'old_value': o.s.rbi, 'new_value': n.s.rbi},
         {'stat': 'baseOnBalls', 'old_value': o.s.baseOnBalls, 'new_value': n.s.baseOnBalls},
         {'stat': 'strikeOuts', 'old_value': o.s.strikeOuts, 'new_value': n.s.strikeOuts},
         {'stat': 'totalBases', 'old_value': o.s.totalBases, 'new_value': n.s.totalBases}]) AS d
  FROM flat n JOIN flat o ON n.game_pk = o.game_pk AND n.player_id = o.player_id AND n.seq = o.seq + 1)
SELECT game_pk, path, player_id, d.stat AS stat, d.old_value AS old_value, d.new_value AS new_value
FROM pairs WHERE d.old_value IS DISTINCT FROM d.new_value
