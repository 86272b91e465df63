-- Team ids that appear under more than one name.
WITH p AS (
  SELECT home_team_id AS team_id, home_team_name AS name, CAST(official_date AS DATE) AS d FROM raw_games
  UNION ALL
  SELECT away_team_id, away_team_name, CAST(official_date AS DATE) FROM raw_games),
q AS (SELECT * FROM p WHERE team_id IS NOT NULL AND name IS NOT NULL)
SELECT team_id, list_sort(list(DISTINCT name)) AS names, min(d) AS first_date, max(d) AS last_date
FROM q GROUP BY team_id HAVING count(DISTINCT name) > 1
