-- Team 116 pitching mart with exact rates rounded once to 2 places.
WITH p AS (SELECT *, CAST(inningsPitched AS DECIMAL(6,1)) AS ip FROM raw_pitching WHERE team_id = 116),
t AS (
  SELECT player_id, count(DISTINCT game_pk) AS g,
         CAST(sum(CAST(floor(ip) * 3 + round((ip - floor(ip)) * 10) AS INTEGER)) AS HUGEINT) AS outs,
         CAST(sum(earnedRuns) AS HUGEINT) AS er, CAST(sum(baseOnBalls) AS HUGEINT) AS bb,
         CAST(sum(hits) AS HUGEINT) AS h, CAST(sum(strikeOuts) AS HUGEINT) AS so,
         sum(wins) AS w, sum(losses) AS l, sum(saves) AS sv
  FROM p GROUP BY player_id),
cur AS (SELECT player_id, arg_max_null(player_name, valid_from) AS player_name
        FROM player_versions WHERE valid_to IS NULL AND player_id IS NOT NULL GROUP BY player_id)
SELECT t.player_id, cur.player_name, CAST(g AS BIGINT) AS g,
       CAST(CAST(outs // 3 AS DECIMAL(20,0)) + CAST(outs % 3 AS DECIMAL(2,0)) * 0.1 AS DECIMAL(21,1)) AS ip_display,
       CAST((outs * 200 + 3) // 6 AS DOUBLE) / 100 AS true_ip,
       CAST(w AS BIGINT) AS w, CAST(l AS BIGINT) AS l, CAST(sv AS BIGINT) AS sv, CAST(so AS BIGINT) AS so,
       CAST(bb AS BIGINT) AS bb, CAST(er AS BIGINT) AS er,
       CASE WHEN outs <> 0 THEN CAST((er * 27 * 200 + outs) // (outs * 2) AS DOUBLE) / 100 END AS era,
       CASE WHEN outs <> 0 THEN CAST(((bb + h) * 3 * 200 + outs) // (outs * 2) AS DOUBLE) / 100 END AS whip,
       CASE WHEN outs <> 0 THEN CAST((so * 27 * 200 + outs) // (outs * 2) AS DOUBLE) / 100 END AS k9
FROM t LEFT JOIN cur ON t.player_id = cur.player_id
