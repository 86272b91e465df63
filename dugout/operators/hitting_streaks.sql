-- Each player's longest run of consecutive games with a hit.
WITH g AS (
  SELECT player_id, game_pk, min(CAST(official_date AS DATE)) AS game_date, max(hits) AS hits
  FROM raw_batting WHERE player_id IS NOT NULL GROUP BY player_id, game_pk),
k AS (SELECT *, coalesce(hits > 0, false) AS hit,
             sum(CASE WHEN coalesce(hits > 0, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY player_id ORDER BY game_date, game_pk
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM g),
s AS (SELECT player_id, grp, count(*) AS len, min(game_date) AS s, max(game_date) AS e
      FROM k WHERE hit GROUP BY player_id, grp),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY len DESC, s, grp) AS rn FROM s),
p AS (SELECT DISTINCT player_id FROM g)
SELECT p.player_id, CAST(coalesce(r.len, 0) AS INTEGER) AS longest_streak, r.s AS streak_start, r.e AS streak_end
FROM p LEFT JOIN r ON p.player_id = r.player_id AND r.rn = 1
