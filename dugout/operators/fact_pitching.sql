-- Pitching fact: keys, date key, innings and 17 counts.
SELECT game_pk, CAST(strftime(CAST(official_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key, team_id, player_id,
       CAST(inningsPitched AS DECIMAL(6,1)) AS innings_pitched, hits, runs, earnedRuns AS earned_runs,
       homeRuns AS home_runs, baseOnBalls AS walks, intentionalWalks AS intentional_walks,
       strikeOuts AS strikeouts, hitByPitch AS hit_by_pitch, battersFaced AS batters_faced,
       numberOfPitches AS pitches, strikes, balls, wins, losses, saves, holds, blownSaves AS blown_saves
FROM raw_pitching
