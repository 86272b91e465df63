"""Builders for small raw tables used by the unit tests.

All names, ids and statistics here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from dugout.schemas import BATTING_FIELDS, PITCHING_FIELDS, RAW_BATTING, RAW_GAMES, RAW_PITCHING, PLAYER_VERSIONS

LOADED = dt.datetime(2026, 8, 20, 6, 30, 0)


def games(spark, rows):
    """rows: dicts with any raw_games columns; the rest default."""
    base = {"game_pk": None, "official_date": "2026-08-19", "season": "2026", "game_type": "R",
            "status": "Final", "away_team_id": 31, "away_team_name": "Gravel Pit Owls", "away_score": 11,
            "home_team_id": 32, "home_team_name": "Ferry Road Nine", "home_score": 8, "loaded_at": LOADED}
    return spark.createDataFrame([tuple({**base, **r}[c] for c in RAW_GAMES.fieldNames()) for r in rows],
                                 RAW_GAMES)


def batting(spark, rows):
    base = {c: None for c in RAW_BATTING.fieldNames()}
    base.update({"game_pk": 70, "official_date": "2026-08-19", "team_id": 32, "position": "LF",
                 "batting_order": "600", "loaded_at": LOADED, "player_name": "Invented Hitter"})
    for f in BATTING_FIELDS:
        base[f] = 0
    return spark.createDataFrame([tuple({**base, **r}[c] for c in RAW_BATTING.fieldNames()) for r in rows],
                                 RAW_BATTING)


def pitching(spark, rows):
    base = {c: None for c in RAW_PITCHING.fieldNames()}
    base.update({"game_pk": 70, "official_date": "2026-08-19", "team_id": 32, "position": "P",
                 "inningsPitched": "0.0", "loaded_at": LOADED, "player_name": "Invented Pitcher"})
    for f in PITCHING_FIELDS[1:]:
        base[f] = 0
    return spark.createDataFrame([tuple({**base, **r}[c] for c in RAW_PITCHING.fieldNames()) for r in rows],
                                 RAW_PITCHING)


def versions(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in PLAYER_VERSIONS.fieldNames()) for r in rows],
                                 PLAYER_VERSIONS)
