-- Typed, snake_case raw batting lines.
SELECT game_pk, CAST(official_date AS DATE) AS game_date, team_id, player_id, player_name, position,
       batting_order, atBats AS at_bats, runs, hits, doubles, triples, homeRuns AS home_runs, rbi,
       baseOnBalls AS walks, intentionalWalks AS intentional_walks, strikeOuts AS strikeouts,
       hitByPitch AS hit_by_pitch, stolenBases AS stolen_bases, caughtStealing AS caught_stealing,
       groundIntoDoublePlay AS gidp, plateAppearances AS plate_appearances, totalBases AS total_bases,
       leftOnBase AS left_on_base, sacBunts AS sac_bunts, sacFlies AS sac_flies, loaded_at
FROM raw_batting
