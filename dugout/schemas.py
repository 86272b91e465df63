"""Declared schemas, field lists and rename maps.

The raw tables keep the API's camelCase statistic names; staging renames them
to snake_case.  The field lists below are the statistics the loader keeps from
each box-score block, in the order they are stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Batting statistics read from a box-score batting block, in stored order.
BATTING_FIELDS = [
    "atBats", "runs", "hits", "doubles", "triples", "homeRuns", "rbi",
    "baseOnBalls", "intentionalWalks", "strikeOuts", "hitByPitch",
    "stolenBases", "caughtStealing", "groundIntoDoublePlay",
    "plateAppearances", "totalBases", "leftOnBase", "sacBunts", "sacFlies",
]

# Pitching statistics read from a box-score pitching block, in stored order.
PITCHING_FIELDS = [
    "inningsPitched", "hits", "runs", "earnedRuns", "homeRuns",
    "baseOnBalls", "intentionalWalks", "strikeOuts", "hitByPitch",
    "battersFaced", "numberOfPitches", "strikes", "balls",
    "wins", "losses", "saves", "holds", "blownSaves",
]

# Staging names that do not follow the plain camelCase to snake_case rule.
STAGING_RENAMES = {
    "official_date": "game_date",
    "baseOnBalls": "walks",
    "strikeOuts": "strikeouts",
    "groundIntoDoublePlay": "gidp",
    "numberOfPitches": "pitches",
}

# Keys that make up an API error envelope; an object with no other key is one.
ERROR_ENVELOPE_KEYS = ["messageNumber", "message", "timestamp", "traceId"]


def snake_case(name: str) -> str:
    """Staging name of a raw column."""
    if name in STAGING_RENAMES:
        return STAGING_RENAMES[name]
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_")
            out.append(ch.lower())
        else:
            out.append(ch)
    return "".join(out)


_GAME_COLUMNS = [
    ("game_pk", T.LongType()), ("official_date", T.StringType()), ("season", T.StringType()),
    ("game_type", T.StringType()), ("status", T.StringType()),
    ("away_team_id", T.LongType()), ("away_team_name", T.StringType()), ("away_score", T.IntegerType()),
    ("home_team_id", T.LongType()), ("home_team_name", T.StringType()), ("home_score", T.IntegerType()),
]

_LINE_KEYS = [
    ("game_pk", T.LongType()), ("official_date", T.StringType()), ("team_id", T.LongType()),
    ("player_id", T.LongType()), ("player_name", T.StringType()), ("position", T.StringType()),
]


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_GAMES = _struct(_GAME_COLUMNS + [("loaded_at", T.TimestampType())])
RAW_BATTING = _struct(_LINE_KEYS + [("batting_order", T.StringType())]
                      + [(f, T.IntegerType()) for f in BATTING_FIELDS]
                      + [("loaded_at", T.TimestampType())])
RAW_PITCHING = _struct(_LINE_KEYS + [("inningsPitched", T.StringType())]
                       + [(f, T.IntegerType()) for f in PITCHING_FIELDS[1:]]
                       + [("loaded_at", T.TimestampType())])

SCHEDULE_FILES = _struct([("path", T.StringType()), ("fetched_at", T.TimestampType()),
                          ("body", T.StringType())])
BOXSCORE_FILES = _struct([("path", T.StringType()), ("game_pk", T.LongType()),
                          ("fetched_at", T.TimestampType()), ("body", T.StringType())])
PLAYER_VERSIONS = _struct([
    ("player_id", T.LongType()), ("player_name", T.StringType()),
    ("current_team_id", T.LongType()), ("position", T.StringType()),
    ("valid_from", T.TimestampNTZType()), ("valid_to", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "raw_games": RAW_GAMES,
    "raw_batting": RAW_BATTING,
    "raw_pitching": RAW_PITCHING,
    "schedule_files": SCHEDULE_FILES,
    "boxscore_files": BOXSCORE_FILES,
    "player_versions": PLAYER_VERSIONS,
}

# JSON shape of one schedule document: only the fields the loader reads.
_TEAM_SIDE = T.StructType([
    T.StructField("team", T.StructType([T.StructField("id", T.LongType()),
                                        T.StructField("name", T.StringType())])),
    T.StructField("score", T.StringType()),  # a number or text, read strictly later
])
SCHEDULE_GAME = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("officialDate", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("gameType", T.StringType()),
    T.StructField("status", T.StructType([T.StructField("detailedState", T.StringType())])),
    T.StructField("teams", T.StructType([T.StructField("away", _TEAM_SIDE),
                                         T.StructField("home", _TEAM_SIDE)])),
])
SCHEDULE_DOC = T.StructType([
    T.StructField("dates", T.ArrayType(T.StructType([
        T.StructField("games", T.ArrayType(SCHEDULE_GAME)),
    ]))),
])

# JSON shape of one box score: per side the team id and the players map.
# Statistic blocks are read as string maps so that an empty block ({}) stays
# distinguishable from an absent one and any key can be looked up.
BOX_PLAYER = T.StructType([
    T.StructField("person", T.StructType([T.StructField("id", T.LongType()),
                                          T.StructField("fullName", T.StringType())])),
    T.StructField("position", T.StructType([T.StructField("abbreviation", T.StringType())])),
    T.StructField("battingOrder", T.StringType()),
    T.StructField("stats", T.StructType([
        T.StructField("batting", T.MapType(T.StringType(), T.StringType())),
        T.StructField("pitching", T.MapType(T.StringType(), T.StringType())),
    ])),
])
BOX_SIDE = T.StructType([
    T.StructField("team", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("players", T.MapType(T.StringType(), BOX_PLAYER)),
])
BOX_DOC = T.StructType([
    T.StructField("teams", T.StructType([T.StructField("away", BOX_SIDE),
                                         T.StructField("home", BOX_SIDE)])),
])
