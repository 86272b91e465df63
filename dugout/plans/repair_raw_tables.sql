SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_pk, team_id, player_id ORDER BY
    loaded_at DESC NULLS LAST, official_date DESC NULLS LAST, player_name DESC NULLS LAST, position DESC NULLS LAST,
    batting_order DESC NULLS LAST, atBats DESC NULLS LAST, runs DESC NULLS LAST, hits DESC NULLS LAST,
    doubles DESC NULLS LAST, triples DESC NULLS LAST, homeRuns DESC NULLS LAST, rbi DESC NULLS LAST,
    baseOnBalls DESC NULLS LAST, intentionalWalks DESC NULLS LAST, strikeOuts DESC NULLS LAST, hitByPitch DESC NULLS LAST,
    stolenBases DESC NULLS LAST, caughtStealing DESC NULLS LAST, groundIntoDoublePlay DESC NULLS LAST,
    plateAppearances DESC NULLS LAST, totalBases DESC NULLS LAST, leftOnBase DESC NULLS LAST, sacBunts DESC NULLS LAST,
    sacFlies DESC NULLS LAST) AS place
  FROM raw_batting WHERE player_id IS NOT NULL)
WHERE place = 1
