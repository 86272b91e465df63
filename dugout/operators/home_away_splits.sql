-- Team 116 hitters split by home and away games.
WITH s AS (
  SELECT game_pk, max(CASE WHEN home_team_id = 116 THEN 1 ELSE 0 END) AS is_home,
         max(CASE WHEN away_team_id = 116 THEN 1 ELSE 0 END) AS is_away
  FROM raw_games WHERE home_team_id = 116 OR away_team_id = 116 GROUP BY game_pk),
l AS (SELECT b.*, CASE WHEN s.is_home = 1 THEN 'home' WHEN s.is_away = 1 THEN 'away' END AS split
      FROM raw_batting b LEFT JOIN s ON b.game_pk = s.game_pk WHERE b.team_id = 116),
t AS (
  SELECT player_id, split, count(DISTINCT game_pk) AS g,
         CAST(sum(atBats) AS HUGEINT) AS ab, CAST(sum(hits) AS HUGEINT) AS h, CAST(sum(baseOnBalls) AS HUGEINT) AS bb,
         CAST(sum(hitByPitch) AS HUGEINT) AS hbp, CAST(sum(sacFlies) AS HUGEINT) AS sf,
         CAST(sum(totalBases) AS HUGEINT) AS tb
  FROM l GROUP BY player_id, split),
f AS (SELECT *, h + bb + hbp AS ob, ab + bb + hbp + sf AS pa FROM t)
SELECT player_id, split, CAST(g AS BIGINT) AS g, CAST(ab AS BIGINT) AS ab, CAST(h AS BIGINT) AS h,
       CASE WHEN ab <> 0 THEN CAST((h * 2000 + ab) // (ab * 2) AS DOUBLE) / 1000 END AS avg,
       CASE WHEN ab * pa <> 0 THEN CAST(((ob * ab + tb * pa) * 2000 + ab * pa) // (ab * pa * 2) AS DOUBLE) / 1000 END AS ops
FROM f
