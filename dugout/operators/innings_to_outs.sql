-- Outs per pitching line from innings in baseball notation.
WITH p AS (SELECT game_pk, team_id, player_id, CAST(inningsPitched AS DECIMAL(6,1)) AS ip FROM raw_pitching)
SELECT game_pk, team_id, player_id, ip AS innings_pitched,
       CAST(floor(ip) * 3 + round((ip - floor(ip)) * 10) AS INTEGER) AS outs
FROM p
