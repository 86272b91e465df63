"""Publishes the league's season marts and brings them up to date after an ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import season_marts
from dugout.plans.raw_store import changed_games, commits, read_raw_tables
from dugout.sources.tables import committed_folders

MARTS = {"batting": (season_marts.batting_state, season_marts.batting_mart),
         "pitching": (season_marts.pitching_state, season_marts.pitching_mart)}


def _versions(spark: SparkSession, out: str, kind: str) -> list[str]:
    return [v for v in committed_folders(spark, f"{out}/{kind}") if v.startswith("after=")]


def read_mart(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """The latest published season mart of a ``kind`` (batting or pitching)."""
    return MARTS[kind][1](spark.read.parquet(f"{out}/{kind}/{_versions(spark, out, kind)[-1]}"))


def refresh_season_marts(spark: SparkSession, root: str, out: str) -> None:
    """Publishes the season marts of the warehouse at ``root`` below ``out``.

    The first call totals all lines.  Later ones read the mart published last
    and the old and new lines of the games loaded since, and publish nothing
    if there are none.  A version is named after the last load that it
    contains, so a run that failed is made up for by the next.
    """
    last = commits(spark, root)[-1].run
    now = read_raw_tables(spark, root)
    for kind, (state_of, _) in MARTS.items():
        lines, versions = f"raw_{kind}", _versions(spark, out, kind)
        if not versions:
            state = state_of(now[lines], now["raw_games"])
        else:
            since = versions[-1].removeprefix("after=")
            if since == last:
                continue
            then, games = read_raw_tables(spark, root, until=since), changed_games(spark, root, since)
            if games is None:
                raise ValueError("a raw table was rewritten; publish its marts into a new folder")
            before, after = (state_of(*[tables[t].join(games, "game_pk", "left_semi") for t in (lines, "raw_games")]) for tables in (then, now))
            state = season_marts.updated(spark.read.parquet(f"{out}/{kind}/{versions[-1]}"), before, after)
        state.write.mode("errorifexists").parquet(f"{out}/{kind}/after={last}")
