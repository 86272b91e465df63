"""Helpers shared by the text operators: working tables, word shingles, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import new_run_dir

SHINGLE_WORDS = 5
BROADCAST_ROWS = 1_000_000
NOT_WORD = r"[^\p{L}\p{N}]+"


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the cluster's shared folder and reads it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables returned by ``saved`` that nothing will read any more."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(docs: DataFrame, label: str = "documents") -> DataFrame:
    """A stored copy of ``docs``: ``row_id`` is unique, ``doc`` holds all columns of a row.

    Operators identify rows by ``row_id``, so null or repeated document ids
    are harmless, and further columns cannot clash with an operator's own.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")), label)


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcasts a stored table of short rows when it is small enough; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The numbered rows whose row_id is among stored ``ids``; texts are not shuffled for up to a million ids."""
    return rows.join(bounded_broadcast(ids.select("row_id")), "row_id", "left_semi")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The numbered rows whose row_id is not among stored ``ids``; see :func:`only`."""
    return rows.join(bounded_broadcast(ids.select("row_id")), "row_id", "left_anti")


def filled(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for null or blank text."""
    return F.filter(F.split(F.lower(filled(text)), NOT_WORD), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def shingles(hashes: Column, n: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of every run of ``n`` words, repeats included.

    A text of fewer than ``n`` words has one shingle of all its words; a text
    without words has none.
    """
    def of(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - n), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(n)]))
        return (F.when(F.size(h) >= n, runs).when(F.size(h) > 0, F.array(F.xxhash64(h)))
                .otherwise(F.array().cast("array<bigint>")))

    # The lambda binds the hashes, so they are computed once however the plan is rewritten.
    return F.get(F.transform(F.array(hashes), of), F.lit(0))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each slice holds at most ``max_bytes`` of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)
