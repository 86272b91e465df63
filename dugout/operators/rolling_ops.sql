-- Team 116 hitters' OPS over their last ten lines.
WITH l AS (SELECT *, CAST(official_date AS DATE) AS game_date FROM raw_batting WHERE team_id = 116 AND player_id IS NOT NULL),
w AS (
  SELECT player_id, game_pk, game_date, count(*) OVER win AS n,
         CAST(sum(hits) OVER win AS HUGEINT) AS h, CAST(sum(baseOnBalls) OVER win AS HUGEINT) AS bb,
         CAST(sum(hitByPitch) OVER win AS HUGEINT) AS hbp, CAST(sum(sacFlies) OVER win AS HUGEINT) AS sf,
         CAST(sum(atBats) OVER win AS HUGEINT) AS ab, CAST(sum(totalBases) OVER win AS HUGEINT) AS tb
  FROM l WINDOW win AS (PARTITION BY player_id
      ORDER BY game_date NULLS FIRST, game_pk NULLS FIRST, loaded_at NULLS FIRST, batting_order NULLS FIRST,
               hits NULLS FIRST, atBats NULLS FIRST, totalBases NULLS FIRST, baseOnBalls NULLS FIRST,
               hitByPitch NULLS FIRST, sacFlies NULLS FIRST
      ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
f AS (SELECT *, h + bb + hbp AS ob, ab + bb + hbp + sf AS pa FROM w)
SELECT player_id, game_pk, game_date, CAST(n AS INTEGER) AS lines_in_window,
       CASE WHEN ab * pa <> 0 THEN CAST(((ob * ab + tb * pa) * 2000 + ab * pa) // (ab * pa * 2) AS DOUBLE) / 1000 END AS ops
FROM f
