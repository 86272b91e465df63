-- Runs scored and allowed per team, season and month.
WITH v AS (
  SELECT home_team_id AS team_id, CAST(season AS INTEGER) AS season,
         CAST(month(CAST(official_date AS DATE)) AS INTEGER) AS month, home_score AS tr, away_score AS orr
  FROM raw_games WHERE status = 'Final'
  UNION ALL
  SELECT away_team_id, CAST(season AS INTEGER), CAST(month(CAST(official_date AS DATE)) AS INTEGER),
         away_score, home_score FROM raw_games WHERE status = 'Final')
SELECT team_id, season, month, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(tr) AS BIGINT) AS runs_for, CAST(sum(orr) AS BIGINT) AS runs_against
FROM v GROUP BY team_id, season, month
