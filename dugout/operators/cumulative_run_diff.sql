-- Running run differential of team 116 within each season.
WITH g AS (
  SELECT game_pk, CAST(official_date AS DATE) AS game_date, CAST(season AS INTEGER) AS season, loaded_at,
         (CASE WHEN home_team_id = 116 THEN home_score ELSE away_score END)
         - (CASE WHEN home_team_id = 116 THEN away_score ELSE home_score END) AS run_diff
  FROM raw_games WHERE (home_team_id = 116 OR away_team_id = 116) AND status = 'Final')
SELECT CAST(116 AS BIGINT) AS team_id, season, game_pk, game_date, CAST(run_diff AS INTEGER) AS run_diff,
       CAST(sum(run_diff) OVER (PARTITION BY season ORDER BY game_date, game_pk, loaded_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_run_diff
FROM g
