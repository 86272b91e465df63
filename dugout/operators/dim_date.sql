-- Calendar attributes for every day of the game date span.
WITH b AS (SELECT min(CAST(official_date AS DATE)) AS lo, max(CAST(official_date AS DATE)) AS hi FROM raw_games),
s AS (SELECT CAST(d AS DATE) AS full_date
      FROM b, unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
      WHERE b.lo IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, dayname(full_date) AS day_of_week,
       isodow(full_date) IN (6, 7) AS is_weekend
FROM s
