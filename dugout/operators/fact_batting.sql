-- Batting fact: keys, date key and 19 measures.
SELECT game_pk, CAST(strftime(CAST(official_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key, team_id, player_id,
       atBats AS at_bats, runs, hits, doubles, triples, homeRuns AS home_runs, rbi,
       baseOnBalls AS walks, intentionalWalks AS intentional_walks, strikeOuts AS strikeouts,
       hitByPitch AS hit_by_pitch, stolenBases AS stolen_bases, caughtStealing AS caught_stealing,
       groundIntoDoublePlay AS gidp, plateAppearances AS plate_appearances, totalBases AS total_bases,
       leftOnBase AS left_on_base, sacBunts AS sac_bunts, sacFlies AS sac_flies
FROM raw_batting
