-- Team 116's runs per game from its batting lines.
SELECT CAST(116 AS BIGINT) AS team_id, game_pk, min(CAST(official_date AS DATE)) AS game_date,
       CAST(strftime(min(CAST(official_date AS DATE)), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(sum(runs) AS BIGINT) AS runs
FROM raw_batting WHERE team_id = 116 GROUP BY game_pk
