"""Incremental ingest as DataFrame functions (no I/O).

A run selects the batch: usable schedule entries dated from the high-water
mark (minus an optional lookback) through ``as_of``, of final regular-season
games, the last listing per game.  Each batch game takes the usable box score
with the greatest path; its players give batting and pitching lines.  Each
raw table then drops the rows of its own batch keys and takes the batch rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.pieces import looked_up
from dugout.schemas import RAW_BATTING, RAW_GAMES, RAW_PITCHING
from dugout.sources import landing


@dataclass(frozen=True)
class IngestParams:
    """Parameters of one ingest run.  ``run_ts`` is a UTC wall-clock time.

    ``since`` (YYYY-MM-DD) sets the first day of the window; otherwise it is the
    latest day loaded, less ``lookback_days``.
    """
    as_of: str
    run_ts: datetime
    season_start: str = "2026-03-01"
    lookback_days: int = 0
    state: str = "Final"
    game_type: str = "R"
    since: str | None = None


def run_timestamp(run_ts: datetime) -> Column:
    """The run time as a timestamp literal, read as UTC whatever the session zone."""
    aware = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc)
    micros = int(aware.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def window_start(raw_games: DataFrame | None, params: IngestParams) -> Column:
    """First officialDate of the batch: the mark (or season start) minus the lookback.

    The mark is a scalar subquery over the raw games, so it is computed
    inside the same plan and never collected by hand.
    """
    if params.since:
        return F.lit(params.since)
    if raw_games is None:
        start = F.lit(params.season_start)
    else:
        mark = raw_games.select(F.max("official_date")).scalar()
        start = F.coalesce(mark, F.lit(params.season_start))
    if params.lookback_days:
        start = F.date_format(F.date_sub(F.to_date(start, "yyyy-MM-dd"), params.lookback_days), "yyyy-MM-dd")
    return start


def window_entries(entries: DataFrame, raw_games: DataFrame | None, params: IngestParams) -> DataFrame:
    """All entries dated inside the ingest window, in every state."""
    return landing.in_window(entries, window_start(raw_games, params), params.as_of)


def batch_entries(entries: DataFrame, raw_games: DataFrame | None, params: IngestParams) -> DataFrame:
    """The batch: in-window final regular-season entries, the last listing per game."""
    kept = landing.final_regular_entries(window_entries(entries, raw_games, params),
                                         params.state, params.game_type)
    return landing.last_listing_per_game(kept)


def batch_game_rows(batch: DataFrame, params: IngestParams) -> DataFrame:
    rows = landing.game_rows(batch)
    return rows.withColumn("loaded_at", run_timestamp(params.run_ts)).select(*RAW_GAMES.fieldNames())


def missing_boxscores(batch: DataFrame, boxscore_files: DataFrame) -> DataFrame:
    """Batch games without a usable landed box score; non-empty means stop the run."""
    landed = (boxscore_files.join(batch.select("game_pk"), "game_pk", "left_semi")
              .select("game_pk", landing.body_reason().isNull().alias("usable"))
              .groupBy("game_pk").agg(F.count(F.lit(1)).alias("landed_files"), F.max("usable").alias("usable")))
    return (batch.select("game_pk", "official_date").join(landed, "game_pk", "left")
            .where(~F.coalesce("usable", F.lit(False)))
            .select("game_pk", "official_date",
                    F.coalesce("landed_files", F.lit(0)).cast("bigint").alias("landed_files")))


def boxscore_lines(boxscore_files: DataFrame) -> DataFrame:
    """game_pk, batting and pitching: the lines of each game's chosen box score."""
    return (landing.boxscore_choice(boxscore_files, batting=landing.batting_rows(), pitching=landing.pitching_rows())
            .select("game_pk", "batting", "pitching"))


def batch_lines(boxscores: DataFrame, batch: DataFrame, kind: str, params: IngestParams) -> DataFrame:
    """The raw lines of one ``kind`` (batting or pitching), dated from the games' entries."""
    columns = {"batting": RAW_BATTING, "pitching": RAW_PITCHING}[kind].fieldNames()
    return (boxscores.select("game_pk", F.inline(kind)).join(batch.select("game_pk", "official_date"), "game_pk")
            .withColumn("loaded_at", run_timestamp(params.run_ts)).select(*columns))


def replace_by_key(old: DataFrame, batch: DataFrame, n_keys: int, key: str = "game_pk") -> DataFrame:
    """Old rows whose key is not in the batch, plus the whole batch.

    Whole games are replaced, not single rows; a game absent from this
    batch keeps its old rows.  The batch has at most ``n_keys`` keys.
    """
    keys = looked_up(batch.select(key).distinct(), n_keys)
    return old.join(keys, key, "left_anti").unionByName(batch.select(*old.columns))


def replaced_rows(old: dict[str, DataFrame], new: dict[str, DataFrame], n_games: int) -> DataFrame:
    """Per table (name -> rows): how many old rows belong to games with new rows, of which there are at most ``n_games``."""
    counts = [old[table].join(looked_up(new[table].select("game_pk").distinct(), n_games), "game_pk", "left_semi")
              .agg(F.count(F.lit(1)).alias("rows_replaced")).withColumn("table", F.lit(table))
              for table in new if table in old]
    return reduce(DataFrame.unionAll, counts)
