-- Team 116's record per season.
WITH g AS (
  SELECT CAST(season AS INTEGER) AS season,
         CASE WHEN home_team_id = 116 THEN home_score ELSE away_score END AS tr,
         CASE WHEN home_team_id = 116 THEN away_score ELSE home_score END AS orr
  FROM raw_games WHERE (home_team_id = 116 OR away_team_id = 116) AND status = 'Final'),
a AS (SELECT season, count(*) AS games, sum(CASE WHEN tr > orr THEN 1 ELSE 0 END) AS wins,
             sum(tr) AS runs_for, sum(orr) AS runs_against FROM g GROUP BY season)
SELECT CAST(116 AS BIGINT) AS team_id, season, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
       CAST(games - wins AS BIGINT) AS losses,
       CAST((CAST(wins AS HUGEINT) * 2000 + games) // (games * 2) AS DOUBLE) / 1000 AS win_pct,
       CAST(runs_for AS BIGINT) AS runs_for, CAST(runs_against AS BIGINT) AS runs_against,
       CAST(runs_for - runs_against AS BIGINT) AS run_diff
FROM a
