"""Live standings: a streaming aggregate of team records over loaded games.

Appended raw game rows are read as a stream; each final game counts once for
each side's team.  The running totals per (team, season) live in the state
store of the checkpoint, and every micro-batch emits only the groups it
changed (update mode).  The sink appends those updates with their batch id;
the current standings are the latest update of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.operators.reports import team_views
from dugout.schemas import RAW_GAMES


def team_record_updates(games: DataFrame) -> DataFrame:
    """Running games, wins and runs per team and season (works on a stream)."""
    return (team_views(games)
            .groupBy("team_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum(F.col("won").cast("bigint")).alias("wins"),
                 F.sum(F.col("team_runs").cast("bigint")).alias("runs_for"),
                 F.sum(F.col("opponent_runs").cast("bigint")).alias("runs_against")))


def start_team_record_stream(spark: SparkSession, games_dir: str, sink_dir: str, checkpoint: str,
                             max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Stream appended raw-game files into per-batch standings updates."""
    reader = spark.readStream.schema(RAW_GAMES).option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_filter = _stream_folder(spark, games_dir)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    games = reader.parquet(folder)

    def emit(updates: DataFrame, batch_id: int) -> None:
        # A replayed batch appends the same rows again; readers take one
        # row per group from the newest batch, so duplicates are harmless.
        updates.write.mode("append").parquet(f"{sink_dir}/batch_id={batch_id}")

    writer = (team_record_updates(games).writeStream.outputMode("update")
              .foreachBatch(emit).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source needs a folder: a single-file table streams its parent, filtered to it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def current_standings(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest emitted row of every (team, season), with losses derived."""
    updates = spark.read.parquet(sink_dir)
    latest = (updates.groupBy("team_id", "season")
              .agg(F.max(F.struct("batch_id", "games", "wins", "runs_for", "runs_against")).alias("u")))
    return latest.select("team_id", "season", F.col("u.games").alias("games"), F.col("u.wins").alias("wins"),
                         (F.col("u.games") - F.col("u.wins")).alias("losses"),
                         F.col("u.runs_for").alias("runs_for"), F.col("u.runs_against").alias("runs_against"))
