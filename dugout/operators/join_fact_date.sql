-- Calendar attributes attached to every batting line.
WITH b AS (SELECT min(CAST(official_date AS DATE)) AS lo, max(CAST(official_date AS DATE)) AS hi FROM raw_games),
days AS (SELECT CAST(d AS DATE) AS full_date
         FROM b, unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
         WHERE b.lo IS NOT NULL),
dim AS (SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(full_date) AS INTEGER) AS year,
               CAST(month(full_date) AS INTEGER) AS month, dayname(full_date) AS day_of_week,
               isodow(full_date) IN (6, 7) AS is_weekend FROM days)
SELECT l.game_pk, l.player_id, l.date_key, dim.year, dim.month, dim.day_of_week, dim.is_weekend
FROM (SELECT game_pk, player_id, CAST(strftime(CAST(official_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key
      FROM raw_batting) l
LEFT JOIN dim ON l.date_key = dim.date_key
