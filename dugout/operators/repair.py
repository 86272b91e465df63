"""Mending raw tables: repeated loads, lines without a player id, games corrected after they were loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAME_KEY = ("game_pk",)
LINE_KEY = ("game_pk", "team_id", "player_id")


def latest_rows(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One whole row per key: the last loaded.

    Of several with the same ``loaded_at`` the greatest one stays, comparing
    the columns from left to right, with null as the least value.
    """
    best = F.max(F.struct("loaded_at", *[c for c in rows.columns if c != "loaded_at"]))
    return rows.groupBy(*[F.col(c).alias(f"key of {c}") for c in key]).agg(best.alias("row")).select(
        *[F.col(f"row.{c}").alias(c) for c in rows.columns])


def _name_key() -> list:
    """Team, year and name without outer spaces, by which a line without an id is recognised."""
    return [F.col("team_id").alias("team"), F.substring("official_date", 1, 4).alias("year"),
            F.nullif(F.trim("player_name"), F.lit("")).alias("name")]


def player_candidates(lines: DataFrame) -> DataFrame:
    """team, year, name, candidates and player_id for the names of lines without a player id.

    ``lines`` holds the lines of all tables.  ``candidates`` counts the ids that
    lines of the same team, year and name carry; player_id is theirs if there
    is exactly one.
    """
    keyed = lines.select(*_name_key(), "player_id").where("name is not null")
    wanted = keyed.where("player_id is null").select("team", "year", "name").distinct()
    ids = keyed.where("player_id is not null").join(wanted, ["team", "year", "name"], "left_semi").distinct()
    return ids.groupBy("team", "year", "name").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("player_id").alias("least")).select(
        "team", "year", "name", "candidates", F.when(F.col("candidates") == 1, F.col("least")).alias("found_id"))


def with_candidates(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """The lines without a player id, with ``candidates`` (0 if there are none) and ``found_id``."""
    without = lines.where("player_id is null").select("*", F.struct(*_name_key()).alias("who"))
    return (without.join(candidates, [F.col(f"who.{c}") == candidates[c] for c in ("team", "year", "name")], "left")
            .select(*lines.columns, F.coalesce("candidates", F.lit(0)).alias("candidates"), "found_id"))


def with_found_ids(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """All lines, those without a player id with the one found for them, if any."""
    found = with_candidates(lines, candidates).withColumn("player_id", F.col("found_id")).select(*lines.columns)
    return lines.where("player_id is not null").unionAll(found)


def row_differences(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """game_pk, old and new: different rows of a game that only one side has.

    All columns but ``loaded_at`` are compared; nulls are equal and repeated
    rows count once.  Games that ``landed`` lacks have no differences.
    """
    columns = [c for c in raw.columns if c != "loaded_at"]
    sides = [df.select(*columns, F.lit(side).alias("side")) for df, side in ((raw, 1), (landed, 2))]
    rows = sides[0].unionAll(sides[1]).groupBy(*columns).agg(F.min("side").alias("low"), F.max("side").alias("high"))
    return (rows.groupBy("game_pk").agg(F.count_if(F.col("high") == 1).alias("old"), F.count_if(F.col("low") == 2).alias("new"),
                                        F.max("high").alias("last"))
            .where((F.col("last") == 2) & (F.col("old") + F.col("new") > 0)).drop("last"))


def corrected_games(raw: dict[str, DataFrame], landed: dict[str, DataFrame]) -> DataFrame:
    """Loaded games whose landed rows differ from the raw ones, with the number of rows that differ per table.

    Both arguments hold raw_games, raw_batting and raw_pitching; games missing
    from either raw_games are left out.
    """
    dates = landed["raw_games"].select("game_pk", "official_date")
    both = dates.join(raw["raw_games"].select("game_pk"), "game_pk", "left_semi")
    parts = []
    for table in raw:
        counts = row_differences(*[side[table].join(both, "game_pk", "left_semi") for side in (raw, landed)])
        parts.append(counts.select("game_pk", F.lit(table).alias("table"), "old", "new"))

    def total(table: str, side: str):
        return F.sum(F.when(F.col("table") == table, F.col(side)).otherwise(0))

    return (reduce(DataFrame.unionAll, parts).groupBy("game_pk").agg(
        (F.count_if(F.col("table") == "raw_games") > 0).alias("game_changed"),
        *[total(f"raw_{kind}", side).alias(f"{kind}_{side}") for kind in ("batting", "pitching") for side in ("old", "new")])
        .join(dates, "game_pk")
        .select("game_pk", "official_date", "game_changed", "batting_old", "batting_new", "pitching_old", "pitching_new"))
