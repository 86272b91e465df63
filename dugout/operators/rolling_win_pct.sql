-- Team 116's win percentage over its last ten games of each season.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY loaded_at DESC) AS rn
                 FROM raw_games WHERE game_pk IS NOT NULL AND status = 'Final'
                   AND (home_team_id = 116 OR away_team_id = 116)) WHERE rn = 1),
g AS (
  SELECT CAST(season AS INTEGER) AS season, game_pk, CAST(official_date AS DATE) AS game_date,
         CASE WHEN (CASE WHEN home_team_id = 116 THEN home_score ELSE away_score END)
                 > (CASE WHEN home_team_id = 116 THEN away_score ELSE home_score END) THEN 1 ELSE 0 END AS win
  FROM latest),
w AS (
  SELECT season, game_pk, game_date, count(*) OVER win AS n, sum(win) OVER win AS wins
  FROM g WINDOW win AS (PARTITION BY season ORDER BY game_date, game_pk ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT season, game_pk, game_date, CAST(n AS INTEGER) AS games_in_window, CAST(wins AS INTEGER) AS wins_in_window,
       CAST((CAST(wins AS HUGEINT) * 2000 + n) // (n * 2) AS DOUBLE) / 1000 AS win_pct
FROM w
