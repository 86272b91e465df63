"""Streaming standings: any split of the rows and a restart give the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from dugout import jobs
from dugout.streaming.team_record_stream import current_standings, start_team_record_stream
from tests.compare import canon_rows, spark_rows, duck_rows
from dugout.sql_oracles import oracle_sql


def test_standings_stream_over_appended_files_and_restart(spark, data_dir):
    root = str(data_dir / "odd")
    games = jobs._t(spark, root, "raw_games")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = f"{run}/games"
    parts = [games.where(F.col("game_pk") % 3 == i) for i in range(3)]
    for i, part in enumerate(parts):
        # Append one slice, run the stream to the end, stop, then restart.
        part.write.mode("append").parquet(src)
        q = start_team_record_stream(spark, src, f"{run}/updates", f"{run}/checkpoint", max_files_per_trigger=1)
        q.awaitTermination()
    got = current_standings(spark, f"{run}/updates")
    _, want = duck_rows(root, oracle_sql("stream_team_record"))
    assert canon_rows(spark_rows(got)) == canon_rows(want)
    assert spark.read.parquet(f"{run}/updates").select("batch_id").distinct().count() >= 3
