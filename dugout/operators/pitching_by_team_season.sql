-- Pitching statistics per team, season and pitcher.
WITH s AS (SELECT game_pk, min(CAST(season AS INTEGER)) AS season FROM raw_games WHERE game_pk IS NOT NULL GROUP BY game_pk),
p AS (SELECT p.*, s.season, CAST(inningsPitched AS DECIMAL(6,1)) AS ip
      FROM raw_pitching p LEFT JOIN s ON p.game_pk = s.game_pk),
t AS (
  SELECT team_id, season, player_id, count(DISTINCT game_pk) AS g,
         CAST(sum(CAST(floor(ip) * 3 + round((ip - floor(ip)) * 10) AS INTEGER)) AS HUGEINT) AS outs,
         CAST(sum(earnedRuns) AS HUGEINT) AS er, CAST(sum(baseOnBalls) AS HUGEINT) AS bb,
         CAST(sum(hits) AS HUGEINT) AS h, CAST(sum(strikeOuts) AS HUGEINT) AS so
  FROM p GROUP BY team_id, season, player_id)
SELECT team_id, season, player_id, CAST(g AS BIGINT) AS g, CAST(outs AS BIGINT) AS outs,
       CASE WHEN outs <> 0 THEN CAST((er * 27 * 200 + outs) // (outs * 2) AS DOUBLE) / 100 END AS era,
       CASE WHEN outs <> 0 THEN CAST(((bb + h) * 3 * 200 + outs) // (outs * 2) AS DOUBLE) / 100 END AS whip,
       CASE WHEN outs <> 0 THEN CAST((so * 27 * 200 + outs) // (outs * 2) AS DOUBLE) / 100 END AS k9
FROM t
