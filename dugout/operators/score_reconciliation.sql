-- Games whose official score differs from the runs of their batting lines.
WITH g AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY loaded_at DESC) AS rn
                 FROM raw_games WHERE game_pk IS NOT NULL) WHERE rn = 1),
l AS (SELECT game_pk, team_id, player_id, batting_order, max(runs) AS runs
      FROM raw_batting GROUP BY game_pk, team_id, player_id, batting_order),
t AS (SELECT game_pk, team_id, sum(runs) AS line_runs FROM l GROUP BY game_pk, team_id),
s AS (SELECT game_pk, 'home' AS side, home_team_id AS team_id, home_score AS score FROM g
      UNION ALL SELECT game_pk, 'away', away_team_id, away_score FROM g)
SELECT s.game_pk, s.side, s.score, CAST(t.line_runs AS BIGINT) AS line_runs
FROM s LEFT JOIN t ON s.game_pk = t.game_pk AND s.team_id = t.team_id
WHERE NOT (s.score IS NOT NULL AND t.line_runs IS NOT NULL AND s.score = t.line_runs)
