-- Team 116 batting totals per player.
SELECT player_id, CAST(count(DISTINCT game_pk) AS BIGINT) AS g,
       CAST(sum(atBats) AS BIGINT) AS ab, CAST(sum(hits) AS BIGINT) AS h, CAST(sum(baseOnBalls) AS BIGINT) AS bb,
       CAST(sum(hitByPitch) AS BIGINT) AS hbp, CAST(sum(sacFlies) AS BIGINT) AS sf,
       CAST(sum(totalBases) AS BIGINT) AS tb, CAST(sum(homeRuns) AS BIGINT) AS hr, CAST(sum(rbi) AS BIGINT) AS rbi,
       CAST(sum(runs) AS BIGINT) AS r, CAST(sum(strikeOuts) AS BIGINT) AS so, CAST(sum(stolenBases) AS BIGINT) AS sb
FROM raw_batting WHERE team_id = 116 GROUP BY player_id
