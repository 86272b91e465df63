"""The ingest run as a stream over landed schedule files.

Each micro-batch is one ordinary ingest run over its own files, with box scores
read as a batch from where they land.  Progress lives in the checkpoint: a
stopped stream goes on after the last finished micro-batch, and one that failed
(for example for a game without a usable box score) has changed nothing and is
replayed.

There is no event-time watermark.  Each micro-batch loads games from the latest
loaded day on, or from ``params.since``; with the latter, files may be cut into
micro-batches anywhere and give the same tables as one batch run over them all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.operators.ingest import IngestParams
from dugout.plans.ingest_run import run_ingest
from dugout.sources.tables import over_all_cores


def landed_schedule_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 50) -> DataFrame:
    """Landed schedule files as a stream of (path, fetched_at, body) rows.

    ``fetched_at`` is the file's modification time; the file source takes
    files oldest first, which is fetch order when files are landed in order.
    """
    raw = (spark.readStream.format("text").option("wholetext", True)
           .option("recursiveFileLookup", True)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .load(landing_dir))
    return raw.select(F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def start_ingest_stream(files: DataFrame, warehouse: str, read_boxscores: Callable[[], DataFrame],
                        params: IngestParams, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest of a stream of landed schedules (path, fetched_at, body).

    ``read_boxscores`` is called in every micro-batch, so box scores that
    landed after the start are seen.  With ``available_now`` off the stream
    goes on running, and each micro-batch takes games up to its own day
    instead of ``params.as_of``.  ``params.run_ts`` is replaced by the
    micro-batch's own start time, so a row's ``loaded_at`` tells which
    micro-batch last loaded it.
    """
    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        own = replace(params, run_ts=now, as_of=params.as_of if available_now else f"{now:%Y-%m-%d}")
        run_ingest(batch.sparkSession, warehouse, over_all_cores(batch), read_boxscores(), own)

    writer = files.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
