-- Season series between every pair of teams.
WITH v AS (
  SELECT CAST(season AS INTEGER) AS season, home_team_id AS team_id, away_team_id AS opponent_id,
         home_score AS tr, away_score AS orr FROM raw_games WHERE status = 'Final'
  UNION ALL
  SELECT CAST(season AS INTEGER), away_team_id, home_team_id, away_score, home_score
  FROM raw_games WHERE status = 'Final')
SELECT season, team_id, opponent_id, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(CASE WHEN tr > orr THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(tr) AS BIGINT) AS runs_for, CAST(sum(orr) AS BIGINT) AS runs_against
FROM v GROUP BY season, team_id, opponent_id
