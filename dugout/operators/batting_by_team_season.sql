-- Batting statistics per team, season and player.
WITH s AS (SELECT game_pk, min(CAST(season AS INTEGER)) AS season FROM raw_games WHERE game_pk IS NOT NULL GROUP BY game_pk),
t AS (
  SELECT b.team_id, s.season, b.player_id, count(DISTINCT b.game_pk) AS g,
         CAST(sum(atBats) AS HUGEINT) AS ab, CAST(sum(hits) AS HUGEINT) AS h, sum(homeRuns) AS hr,
         CAST(sum(baseOnBalls) AS HUGEINT) AS bb, CAST(sum(hitByPitch) AS HUGEINT) AS hbp,
         CAST(sum(sacFlies) AS HUGEINT) AS sf, CAST(sum(totalBases) AS HUGEINT) AS tb
  FROM raw_batting b LEFT JOIN s ON b.game_pk = s.game_pk
  GROUP BY b.team_id, s.season, b.player_id),
f AS (SELECT *, h + bb + hbp AS ob, ab + bb + hbp + sf AS pa FROM t)
SELECT team_id, season, player_id, CAST(g AS BIGINT) AS g, CAST(ab AS BIGINT) AS ab, CAST(h AS BIGINT) AS h,
       CAST(hr AS BIGINT) AS hr,
       CASE WHEN ab <> 0 THEN CAST((h * 2000 + ab) // (ab * 2) AS DOUBLE) / 1000 END AS avg,
       CASE WHEN pa <> 0 THEN CAST((ob * 2000 + pa) // (pa * 2) AS DOUBLE) / 1000 END AS obp,
       CASE WHEN ab <> 0 THEN CAST((tb * 2000 + ab) // (ab * 2) AS DOUBLE) / 1000 END AS slg,
       CASE WHEN ab * pa <> 0 THEN CAST(((ob * ab + tb * pa) * 2000 + ab * pa) // (ab * pa * 2) AS DOUBLE) / 1000 END AS ops
FROM f
