-- Team 116's record on weekends against weekdays.
WITH g AS (
  SELECT isodow(CAST(official_date AS DATE)) IN (6, 7) AS is_weekend,
         CASE WHEN home_team_id = 116 THEN home_score ELSE away_score END AS tr,
         CASE WHEN home_team_id = 116 THEN away_score ELSE home_score END AS orr
  FROM raw_games WHERE (home_team_id = 116 OR away_team_id = 116) AND status = 'Final'),
a AS (SELECT is_weekend, count(*) AS games, sum(CASE WHEN tr > orr THEN 1 ELSE 0 END) AS wins,
             sum(tr - orr) AS run_diff FROM g GROUP BY is_weekend)
SELECT is_weekend, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
       CAST((CAST(wins AS HUGEINT) * 2000 + games) // (games * 2) AS DOUBLE) / 1000 AS win_pct,
       CAST(run_diff AS BIGINT) AS run_diff
FROM a
