-- Hitters before and after each change of team.
WITH l AS (SELECT *, lag(team_id) OVER w AS last_team FROM raw_batting WHERE player_id IS NOT NULL
           WINDOW w AS (PARTITION BY player_id ORDER BY official_date, game_pk, team_id)),
n AS (SELECT *, sum(CAST(last_team IS DISTINCT FROM team_id AS INTEGER)) OVER (
        PARTITION BY player_id ORDER BY official_date, game_pk, team_id RANGE UNBOUNDED PRECEDING) AS stint FROM l),
t AS (
  SELECT player_id, stint, team_id, min({d: official_date, k: game_pk}) AS first, count(DISTINCT game_pk) AS g,
         CAST(sum(atBats) AS HUGEINT) AS ab, CAST(sum(hits) AS HUGEINT) AS h, CAST(sum(baseOnBalls) AS HUGEINT) AS bb,
         CAST(sum(hitByPitch) AS HUGEINT) AS hbp, CAST(sum(sacFlies) AS HUGEINT) AS sf, CAST(sum(totalBases) AS HUGEINT) AS tb
  FROM n GROUP BY player_id, stint, team_id),
f AS (SELECT *, h + bb + hbp AS ob, ab + bb + hbp + sf AS pa FROM t),
o AS (SELECT player_id, stint, team_id, first.d AS day, first.k AS game_pk, g, CAST(ab AS BIGINT) AS ab,
             CASE WHEN ab * pa <> 0 THEN CAST(((ob * ab + tb * pa) * 2000 + ab * pa) // (ab * pa * 2) AS DOUBLE) / 1000 END AS ops
      FROM f)
SELECT a.player_id, CAST(a.day AS DATE) AS moved_on, a.game_pk AS first_game_pk, b.team_id AS from_team_id, a.team_id AS to_team_id,
       b.g AS before_g, b.ab AS before_ab, b.ops AS before_ops, a.g AS after_g, a.ab AS after_ab, a.ops AS after_ops
FROM o a JOIN o b ON a.player_id = b.player_id AND a.stint = b.stint + 1
