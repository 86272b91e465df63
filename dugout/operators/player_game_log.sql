-- Every player's games in (date, game) order with running season AVG and OPS.
WITH s AS (SELECT game_pk, min(CAST(season AS INTEGER)) AS season FROM raw_games WHERE game_pk IS NOT NULL GROUP BY game_pk),
g AS (
  SELECT player_id, game_pk, min(CAST(official_date AS DATE)) AS game_date,
         CAST(sum(atBats) AS BIGINT) AS ab, CAST(sum(hits) AS BIGINT) AS h, CAST(sum(homeRuns) AS BIGINT) AS hr,
         CAST(sum(rbi) AS BIGINT) AS rbi, CAST(sum(baseOnBalls) AS BIGINT) AS bb,
         CAST(sum(hitByPitch) AS BIGINT) AS hbp, CAST(sum(sacFlies) AS BIGINT) AS sf,
         CAST(sum(totalBases) AS BIGINT) AS tb
  FROM raw_batting WHERE player_id IS NOT NULL GROUP BY player_id, game_pk),
w AS (
  SELECT g.*, s.season, row_number() OVER win AS n,
         CAST(sum(ab) OVER win AS HUGEINT) AS s_ab, CAST(sum(h) OVER win AS HUGEINT) AS s_h,
         CAST(sum(bb) OVER win AS HUGEINT) AS s_bb, CAST(sum(hbp) OVER win AS HUGEINT) AS s_hbp,
         CAST(sum(sf) OVER win AS HUGEINT) AS s_sf, CAST(sum(tb) OVER win AS HUGEINT) AS s_tb
  FROM g LEFT JOIN s ON g.game_pk = s.game_pk
  WINDOW win AS (PARTITION BY g.player_id, s.season ORDER BY g.game_date NULLS FIRST, g.game_pk NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT *, s_h + s_bb + s_hbp AS ob, s_ab + s_bb + s_hbp + s_sf AS pa FROM w)
SELECT player_id, season, game_pk, game_date, CAST(n AS INTEGER) AS game_of_season, ab, h, hr, rbi,
       CAST(s_ab AS BIGINT) AS season_ab, CAST(s_h AS BIGINT) AS season_h,
       CASE WHEN s_ab <> 0 THEN CAST((s_h * 2000 + s_ab) // (s_ab * 2) AS DOUBLE) / 1000 END AS season_avg,
       CASE WHEN s_ab * pa <> 0 THEN CAST(((ob * s_ab + s_tb * pa) * 2000 + s_ab * pa) // (s_ab * pa * 2) AS DOUBLE) / 1000 END AS season_ops
FROM f
