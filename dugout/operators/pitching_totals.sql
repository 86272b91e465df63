-- Team 116 pitching totals per player, innings converted to outs.
WITH p AS (SELECT *, CAST(inningsPitched AS DECIMAL(6,1)) AS ip FROM raw_pitching WHERE team_id = 116)
SELECT player_id, CAST(count(DISTINCT game_pk) AS BIGINT) AS g,
       CAST(sum(CAST(floor(ip) * 3 + round((ip - floor(ip)) * 10) AS INTEGER)) AS BIGINT) AS outs,
       CAST(sum(earnedRuns) AS BIGINT) AS er, CAST(sum(baseOnBalls) AS BIGINT) AS bb, CAST(sum(hits) AS BIGINT) AS h,
       CAST(sum(strikeOuts) AS BIGINT) AS so, CAST(sum(wins) AS BIGINT) AS w, CAST(sum(losses) AS BIGINT) AS l,
       CAST(sum(saves) AS BIGINT) AS sv
FROM p GROUP BY player_id
