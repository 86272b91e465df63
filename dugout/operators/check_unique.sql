-- Game ids loaded more than once.
SELECT game_pk, CAST(count(*) AS BIGINT) AS occurrences
FROM raw_games WHERE game_pk IS NOT NULL GROUP BY game_pk HAVING count(*) > 1
