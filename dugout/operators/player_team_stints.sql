-- Runs of consecutive versions with the same team.
WITH o AS (
  SELECT *, CASE WHEN lag(current_team_id) OVER w IS NOT DISTINCT FROM current_team_id
                  AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS is_new
  FROM player_versions WINDOW w AS (PARTITION BY player_id ORDER BY valid_from)),
g AS (SELECT *, sum(is_new) OVER (PARTITION BY player_id ORDER BY valid_from
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint FROM o)
SELECT player_id, arg_min_null(current_team_id, valid_from) AS team_id, min(valid_from) AS stint_start,
       arg_max_null(valid_to, valid_from) AS stint_end, CAST(count(*) AS BIGINT) AS versions
FROM g GROUP BY player_id, stint
