-- Typed, snake_case raw pitching lines with exact innings.
SELECT game_pk, CAST(official_date AS DATE) AS game_date, team_id, player_id, player_name, position,
       CAST(inningsPitched AS DECIMAL(6,1)) AS innings_pitched, hits, runs, earnedRuns AS earned_runs,
       homeRuns AS home_runs, baseOnBalls AS walks, intentionalWalks AS intentional_walks,
       strikeOuts AS strikeouts, hitByPitch AS hit_by_pitch, battersFaced AS batters_faced,
       numberOfPitches AS pitches, strikes, balls, wins, losses, saves, holds, blownSaves AS blown_saves,
       loaded_at
FROM raw_pitching
