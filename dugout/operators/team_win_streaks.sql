-- Longest winning and losing streaks per team and season.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY loaded_at DESC) AS rn
                 FROM raw_games WHERE game_pk IS NOT NULL AND status = 'Final') WHERE rn = 1),
v AS (
  SELECT home_team_id AS team_id, CAST(season AS INTEGER) AS season, CAST(official_date AS DATE) AS d, game_pk,
         coalesce(home_score > away_score, false) AS won, coalesce(home_score < away_score, false) AS lost
  FROM latest
  UNION ALL
  SELECT away_team_id, CAST(season AS INTEGER), CAST(official_date AS DATE), game_pk,
         coalesce(away_score > home_score, false), coalesce(away_score < home_score, false)
  FROM latest),
k AS (SELECT *,
        sum(CASE WHEN won THEN 0 ELSE 1 END) OVER w AS wg,
        sum(CASE WHEN lost THEN 0 ELSE 1 END) OVER w AS lg
      FROM v WINDOW w AS (PARTITION BY team_id, season ORDER BY d, game_pk
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ws AS (SELECT team_id, season, wg, count(*) AS n FROM k WHERE won GROUP BY team_id, season, wg),
ls AS (SELECT team_id, season, lg, count(*) AS n FROM k WHERE lost GROUP BY team_id, season, lg),
ts AS (SELECT DISTINCT team_id, season FROM v)
SELECT ts.team_id, ts.season,
       CAST(coalesce((SELECT max(n) FROM ws WHERE ws.team_id IS NOT DISTINCT FROM ts.team_id
                      AND ws.season IS NOT DISTINCT FROM ts.season), 0) AS INTEGER) AS longest_win_streak,
       CAST(coalesce((SELECT max(n) FROM ls WHERE ls.team_id IS NOT DISTINCT FROM ts.team_id
                      AND ls.season IS NOT DISTINCT FROM ts.season), 0) AS INTEGER) AS longest_loss_streak
FROM ts
