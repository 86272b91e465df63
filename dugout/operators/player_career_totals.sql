-- Career batting totals per player.
WITH t AS (
  SELECT player_id, min(CAST(official_date AS DATE)) AS first_date, max(CAST(official_date AS DATE)) AS last_date,
         count(DISTINCT team_id) AS teams, count(DISTINCT game_pk) AS g,
         CAST(sum(atBats) AS HUGEINT) AS ab, CAST(sum(hits) AS HUGEINT) AS h, sum(homeRuns) AS hr, sum(rbi) AS rbi
  FROM raw_batting WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT player_id, first_date, last_date, CAST(teams AS BIGINT) AS teams, CAST(g AS BIGINT) AS g,
       CAST(ab AS BIGINT) AS ab, CAST(h AS BIGINT) AS h, CAST(hr AS BIGINT) AS hr, CAST(rbi AS BIGINT) AS rbi,
       CASE WHEN ab <> 0 THEN CAST((h * 2000 + ab) // (ab * 2) AS DOUBLE) / 1000 END AS avg
FROM t
