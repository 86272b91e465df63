-- Raw text values that staging cannot cast.
WITH checks AS (
  SELECT 'raw_games' AS table_name, game_pk, 'official_date' AS column_name, official_date AS value,
         regexp_full_match(official_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(official_date, '%Y-%m-%d') IS NOT NULL AS ok
  FROM raw_games
  UNION ALL
  SELECT 'raw_games', game_pk, 'season', season,
         regexp_full_match(season, '[+-]?[0-9]+') AND TRY_CAST(season AS INTEGER) IS NOT NULL
  FROM raw_games
  UNION ALL
  SELECT 'raw_batting', game_pk, 'official_date', official_date,
         regexp_full_match(official_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(official_date, '%Y-%m-%d') IS NOT NULL
  FROM raw_batting
  UNION ALL
  SELECT 'raw_pitching', game_pk, 'official_date', official_date,
         regexp_full_match(official_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(official_date, '%Y-%m-%d') IS NOT NULL
  FROM raw_pitching
  UNION ALL
  SELECT 'raw_pitching', game_pk, 'inningsPitched', inningsPitched,
         regexp_full_match(inningsPitched, '[+-]?([0-9]+\.?[0-9]?|\.[0-9])')
           AND TRY_CAST(inningsPitched AS DECIMAL(6,1)) IS NOT NULL
  FROM raw_pitching
)
SELECT table_name, game_pk, column_name, value FROM checks WHERE value IS NOT NULL AND NOT ok
