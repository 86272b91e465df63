"""Staging: typed, renamed views over the raw tables.

Staging never filters or deduplicates.  Dates, seasons and innings are read
strictly: text that is not a valid value fails the job instead of becoming
NULL, and ``strict_casts`` lists exactly the values that would fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.expressions import (
    is_innings_text, is_int32_text, is_iso_date_text, parse_innings, parse_int32,
    parse_iso_date,
)
from dugout.schemas import BATTING_FIELDS, PITCHING_FIELDS, snake_case


def stg_games(raw_games: DataFrame) -> DataFrame:
    """Raw games with game_date as a date and season and scores as integers."""
    return raw_games.select(
        F.col("game_pk"),
        parse_iso_date("official_date").alias("game_date"),
        parse_int32("season").alias("season"),
        "game_type", "status",
        "away_team_id", "away_team_name", F.col("away_score").cast("int").alias("away_score"),
        "home_team_id", "home_team_name", F.col("home_score").cast("int").alias("home_score"),
        "loaded_at",
    )


def stg_batting(raw_batting: DataFrame) -> DataFrame:
    """Raw batting lines with a typed date and snake_case statistic names."""
    return raw_batting.select(
        "game_pk", parse_iso_date("official_date").alias("game_date"),
        "team_id", "player_id", "player_name", "position", "batting_order",
        *[F.col(f).cast("int").alias(snake_case(f)) for f in BATTING_FIELDS],
        "loaded_at",
    )


def stg_pitching(raw_pitching: DataFrame) -> DataFrame:
    """Raw pitching lines with a typed date, exact innings and snake_case names."""
    return raw_pitching.select(
        "game_pk", parse_iso_date("official_date").alias("game_date"),
        "team_id", "player_id", "player_name", "position",
        parse_innings("inningsPitched").alias("innings_pitched"),
        *[F.col(f).cast("int").alias(snake_case(f)) for f in PITCHING_FIELDS[1:]],
        "loaded_at",
    )


def _failures(df: DataFrame, table: str, column: str, ok) -> DataFrame:
    value = F.col(column)
    return (df.where(value.isNotNull() & ~ok(value))
              .select(F.lit(table).alias("table_name"), "game_pk",
                      F.lit(column).alias("column_name"), value.alias("value")))


def strict_casts(raw_games: DataFrame, raw_batting: DataFrame, raw_pitching: DataFrame) -> DataFrame:
    """Raw text values that staging cannot cast, one row per failing value.

    Checked: ``official_date`` of all three tables (a real YYYY-MM-DD date),
    ``raw_games.season`` (a 32-bit integer) and ``raw_pitching.inningsPitched``
    (at most one decimal, below 100000).  NULLs pass.
    """
    parts = [
        _failures(raw_games, "raw_games", "official_date", is_iso_date_text),
        _failures(raw_games, "raw_games", "season", is_int32_text),
        _failures(raw_batting, "raw_batting", "official_date", is_iso_date_text),
        _failures(raw_pitching, "raw_pitching", "official_date", is_iso_date_text),
        _failures(raw_pitching, "raw_pitching", "inningsPitched", is_innings_text),
    ]
    return reduce(DataFrame.unionByName, parts)
