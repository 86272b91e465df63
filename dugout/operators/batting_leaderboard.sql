-- Team 116 batting leaderboard ranked by OPS.
WITH t AS (
  SELECT player_id, count(DISTINCT game_pk) AS g,
         CAST(sum(atBats) AS HUGEINT) AS ab, CAST(sum(hits) AS HUGEINT) AS h, CAST(sum(baseOnBalls) AS HUGEINT) AS bb,
         CAST(sum(hitByPitch) AS HUGEINT) AS hbp, CAST(sum(sacFlies) AS HUGEINT) AS sf,
         CAST(sum(totalBases) AS HUGEINT) AS tb, sum(homeRuns) AS hr, sum(rbi) AS rbi
  FROM raw_batting WHERE team_id = 116 GROUP BY player_id),
f AS (SELECT *, h + bb + hbp AS ob, ab + bb + hbp + sf AS pa FROM t),
cur AS (SELECT player_id, arg_max_null(player_name, valid_from) AS player_name
        FROM player_versions WHERE valid_to IS NULL AND player_id IS NOT NULL GROUP BY player_id),
m AS (
  SELECT f.player_id, cur.player_name, CAST(g AS BIGINT) AS g, CAST(ab AS BIGINT) AS ab, CAST(h AS BIGINT) AS h,
         CAST(hr AS BIGINT) AS hr, CAST(rbi AS BIGINT) AS rbi,
         CASE WHEN ab <> 0 THEN CAST((h * 2000 + ab) // (ab * 2) AS DOUBLE) / 1000 END AS avg,
         CASE WHEN pa <> 0 THEN CAST((ob * 2000 + pa) // (pa * 2) AS DOUBLE) / 1000 END AS obp,
         CASE WHEN ab <> 0 THEN CAST((tb * 2000 + ab) // (ab * 2) AS DOUBLE) / 1000 END AS slg,
         CASE WHEN ab * pa <> 0 THEN CAST(((ob * ab + tb * pa) * 2000 + ab * pa) // (ab * pa * 2) AS DOUBLE) / 1000 END AS ops
  FROM f LEFT JOIN cur ON f.player_id = cur.player_id)
SELECT CAST(row_number() OVER (ORDER BY ops DESC NULLS LAST, player_id ASC NULLS LAST) AS INTEGER) AS rank,
       player_id, player_name, g, ab, h, hr, rbi, avg, obp, slg, ops
FROM m
