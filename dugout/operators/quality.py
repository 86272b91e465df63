"""Declared data checks: not-null, unique and relationship.

Each check returns the violating rows and passes when there are none.  The
report evaluates all declared checks of the warehouse models as one job: the
counts of every check on a model come from a single aggregate over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (the parent key need not be unique)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


# Declared checks of the warehouse models: (model, check, column, parent, parent column).
DECLARED_CHECKS = [
    ("stg_games", "not_null", "game_pk", None, None),
    ("stg_games", "not_null", "game_date", None, None),
    ("stg_games", "unique", "game_pk", None, None),
    ("stg_batting", "not_null", "game_pk", None, None),
    ("stg_batting", "not_null", "player_id", None, None),
    ("stg_pitching", "not_null", "game_pk", None, None),
    ("stg_pitching", "not_null", "player_id", None, None),
    ("dim_team", "not_null", "team_id", None, None),
    ("dim_team", "not_null", "team_name", None, None),
    ("dim_team", "unique", "team_id", None, None),
    ("dim_date", "not_null", "date_key", None, None),
    ("dim_date", "unique", "date_key", None, None),
    ("dim_game", "not_null", "game_pk", None, None),
    ("dim_game", "unique", "game_pk", None, None),
    ("dim_player", "not_null", "player_key", None, None),
    ("dim_player", "not_null", "player_id", None, None),
    ("dim_player", "not_null", "player_name", None, None),
    ("dim_player", "unique", "player_key", None, None),
    ("fact_batting", "not_null", "game_pk", None, None),
    ("fact_batting", "not_null", "player_id", None, None),
    ("fact_batting", "relationships", "game_pk", "dim_game", "game_pk"),
    ("fact_batting", "relationships", "date_key", "dim_date", "date_key"),
    ("fact_batting", "relationships", "team_id", "dim_team", "team_id"),
    ("fact_batting", "relationships", "player_id", "dim_player", "player_id"),
    ("fact_pitching", "not_null", "game_pk", None, None),
    ("fact_pitching", "not_null", "player_id", None, None),
    ("fact_pitching", "relationships", "game_pk", "dim_game", "game_pk"),
    ("fact_pitching", "relationships", "date_key", "dim_date", "date_key"),
    ("fact_pitching", "relationships", "team_id", "dim_team", "team_id"),
    ("fact_pitching", "relationships", "player_id", "dim_player", "player_id"),
    ("mart_batting_season", "not_null", "player_id", None, None),
    ("mart_batting_season", "unique", "player_id", None, None),
    ("mart_batting_season", "relationships", "player_id", "dim_player", "player_id"),
    ("mart_pitching_season", "not_null", "player_id", None, None),
    ("mart_pitching_season", "unique", "player_id", None, None),
    ("mart_pitching_season", "relationships", "player_id", "dim_player", "player_id"),
]

REPORT_SCHEMA = "model string, check_type string, column_name string, failures bigint"


def model_check_failures(models: dict, model: str, checks=None) -> list[DataFrame]:
    """Failure counts of the declared checks on one model, as one-row frames.

    All not-null checks of a model share one aggregate, each unique check is
    one grouped count.  A relationship check counts the rows of each key first,
    so that only keys are joined.
    """
    checks = [c for c in (checks or DECLARED_CHECKS) if c[0] == model]
    df = models[model]
    out = []
    not_null = [c for c in checks if c[1] == "not_null"]
    if not_null:
        agg = df.agg(*[F.count_if(F.col(c[2]).isNull()).alias(f"nn_{i}") for i, c in enumerate(not_null)])
        rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit("not_null").alias("check_type"),
                                  F.lit(c[2]).alias("column_name"),
                                  F.col(f"nn_{i}").cast("bigint").alias("failures"))
                         for i, c in enumerate(not_null)])
        out.append(agg.select(F.inline(rows)))
    for c in checks:
        if c[1] == "unique":
            dup = check_unique(df.select(c[2]), c[2])
            out.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                       .select(F.lit(model).alias("model"), F.lit("unique").alias("check_type"),
                               F.lit(c[2]).alias("column_name"), "failures"))
        elif c[1] == "relationships":
            keys = df.groupBy(c[2]).agg(F.count(F.lit(1)).alias("rows"))
            orphans = check_relationships(keys, c[2], models[c[3]], c[4])
            out.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures"))
                       .select(F.lit(model).alias("model"), F.lit("relationships").alias("check_type"),
                               F.lit(c[2]).alias("column_name"), "failures"))
    return out


def quality_report(models: dict, checks=None) -> DataFrame:
    """One row per declared check with its failure count."""
    checks = checks or DECLARED_CHECKS
    names = []
    for c in checks:
        if c[0] not in names:
            names.append(c[0])
    parts = [p for m in names for p in model_check_failures(models, m, checks)]
    return reduce(DataFrame.unionByName, parts)
