-- Players with broken history intervals.
WITH v AS (
  SELECT player_id, valid_from, valid_to,
         valid_to IS NULL OR valid_to > valid_from AS nonempty FROM player_versions),
pairs AS (
  SELECT DISTINCT a.player_id FROM v a JOIN v b
    ON a.player_id = b.player_id AND a.nonempty AND b.nonempty
   AND (a.valid_from < b.valid_from OR (a.valid_from = b.valid_from AND a.valid_to IS DISTINCT FROM b.valid_to))
   AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31 00:00:00')),
per AS (
  SELECT player_id, CAST(count(*) AS BIGINT) AS versions,
         sum(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END) AS open_n,
         max(CASE WHEN NOT nonempty THEN 1 ELSE 0 END) AS empty_n
  FROM v GROUP BY player_id)
SELECT player_id, 'no_open_version' AS problem, versions FROM per WHERE open_n = 0
UNION ALL SELECT player_id, 'several_open_versions', versions FROM per WHERE open_n > 1
UNION ALL SELECT player_id, 'empty_interval', versions FROM per WHERE empty_n = 1
UNION ALL SELECT per.player_id, 'overlap', versions FROM per JOIN pairs ON per.player_id = pairs.player_id
