-- Rows loaded per season and how many came more than a week late.
WITH r AS (SELECT CAST(season AS INTEGER) AS season,
                  CAST(CAST(timezone('UTC', loaded_at) AS DATE) - CAST(official_date AS DATE) AS INTEGER) AS days_late
           FROM raw_games)
SELECT season, CAST(count(*) AS BIGINT) AS rows, CAST(sum(CASE WHEN days_late > 7 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(max(days_late) AS INTEGER) AS max_days_late, CAST(min(days_late) AS INTEGER) AS min_days_late
FROM r GROUP BY season
