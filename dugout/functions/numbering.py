"""Dense 1-based row numbers in a total order, without a single-partition window.

A global ``row_number()`` over an ordering with no partition pulls every row
into one task.  Instead the rows are range-partitioned on the ordering
(Spark samples the data to balance the ranges, so even a long run of equal
leading keys is split), each partition numbers its rows locally, and a
partition's offset is the row count of all earlier partitions.  Only one
count per partition passes through a single task; that table has one row per
Spark partition, so broadcasting it is safe.  The ranged rows are
checkpointed to the shared folder first, so the counts and the numbering see
exactly the same partitioning even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import shared_dir


def number_rows(df: DataFrame, order: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` (a total order)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    shared_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *df.columns,
        (F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).cast("bigint").alias(name))
