-- Top ten home-run hitters of team 116.
WITH t AS (SELECT player_id, CAST(sum(homeRuns) AS BIGINT) AS hr FROM raw_batting WHERE team_id = 116 GROUP BY player_id),
r AS (SELECT *, row_number() OVER (ORDER BY hr DESC NULLS LAST, player_id ASC NULLS LAST) AS rn FROM t),
cur AS (SELECT player_id, arg_max_null(player_name, valid_from) AS player_name
        FROM player_versions WHERE valid_to IS NULL AND player_id IS NOT NULL GROUP BY player_id)
SELECT CAST(rn AS INTEGER) AS rank, r.player_id, cur.player_name, hr
FROM r LEFT JOIN cur ON r.player_id = cur.player_id WHERE rn <= 10
