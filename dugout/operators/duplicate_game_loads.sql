-- Games loaded more than once and their copies per raw table.
WITH d AS (SELECT game_pk, count(*) AS game_copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
           FROM raw_games WHERE game_pk IS NOT NULL GROUP BY game_pk HAVING count(*) > 1),
b AS (SELECT game_pk, count(*) AS n FROM raw_batting GROUP BY game_pk),
p AS (SELECT game_pk, count(*) AS n FROM raw_pitching GROUP BY game_pk)
SELECT d.game_pk, CAST(game_copies AS BIGINT) AS game_copies, CAST(coalesce(b.n, 0) AS BIGINT) AS batting_rows,
       CAST(coalesce(p.n, 0) AS BIGINT) AS pitching_rows, first_loaded, last_loaded
FROM d LEFT JOIN b ON d.game_pk = b.game_pk LEFT JOIN p ON d.game_pk = p.game_pk
