-- League standings per season.
WITH v AS (
  SELECT home_team_id AS team_id, CAST(season AS INTEGER) AS season, home_score AS tr, away_score AS orr
  FROM raw_games WHERE status = 'Final'
  UNION ALL
  SELECT away_team_id, CAST(season AS INTEGER), away_score, home_score FROM raw_games WHERE status = 'Final'),
a AS (SELECT season, team_id, count(*) AS games, sum(CASE WHEN tr > orr THEN 1 ELSE 0 END) AS wins,
             sum(tr) AS runs_for, sum(orr) AS runs_against FROM v GROUP BY season, team_id),
r AS (SELECT season, team_id, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
             CAST(games - wins AS BIGINT) AS losses,
             CAST((CAST(wins AS HUGEINT) * 2000 + games) // (games * 2) AS DOUBLE) / 1000 AS win_pct,
             CAST(runs_for AS BIGINT) AS runs_for, CAST(runs_against AS BIGINT) AS runs_against,
             CAST(runs_for - runs_against AS BIGINT) AS run_diff FROM a)
SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY win_pct DESC, run_diff DESC NULLS LAST,
                                  team_id ASC NULLS FIRST) AS INTEGER) AS place
FROM r
