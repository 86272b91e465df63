-- Every day from the first to the last game date.
WITH b AS (SELECT min(CAST(official_date AS DATE)) AS lo, max(CAST(official_date AS DATE)) AS hi FROM raw_games)
SELECT CAST(d AS DATE) AS full_date
FROM b, unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE b.lo IS NOT NULL
