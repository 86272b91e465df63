-- Final standings: games, wins and runs per team and season over all final games.
WITH v AS (
  SELECT home_team_id AS team_id, CAST(season AS INTEGER) AS season, home_score AS tr, away_score AS orr
  FROM raw_games WHERE status = 'Final'
  UNION ALL
  SELECT away_team_id, CAST(season AS INTEGER), away_score, home_score FROM raw_games WHERE status = 'Final')
SELECT team_id, season, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(CASE WHEN tr > orr THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(count(*) - sum(CASE WHEN tr > orr THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       CAST(sum(tr) AS BIGINT) AS runs_for, CAST(sum(orr) AS BIGINT) AS runs_against
FROM v GROUP BY team_id, season
