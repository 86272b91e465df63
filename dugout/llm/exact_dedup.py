"""Exact deduplication by distributed radix partitioning, most significant bytes first.

All documents start in one group.  Each pass reads the next run of bytes (the
digit) of the documents still undecided and splits their groups by it.  A
document is decided once it is alone in its group or its text has ended: texts
that took equal digits up to their end are equal, so no digest is compared.
Most documents are alone after the first pass; the others are stored with row
numbers for the passes that follow.  Digits widen eightfold from pass to pass,
so even very long copies need few passes.  Groups are counted by partial
aggregation, so a group holding a third of all rows is no hot spot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import discard, filled, numbered, only, saved, without
from dugout.sources.tables import read_table

FIRST_DIGIT_BYTES = 64
WIDENING = 8


def _bytes(text: str = "text") -> Column:
    return filled(F.col(text)).cast("binary")


def split_by_first_digit(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents whose first bytes no other document has, and all others with row numbers."""
    begun = docs.select(F.struct("*").alias("doc"), F.substring(_bytes(), 1, FIRST_DIGIT_BYTES).alias("digit"))
    counted = begun.join(begun.groupBy("digit").agg(F.count(F.lit(1)).alias("n")), "digit")
    return counted.where("n = 1").select("doc.*"), numbered(counted.where("n > 1").select("doc.*"))


def exact_groups(rows: DataFrame) -> DataFrame:
    """Groups of equal texts over numbered rows (``row_id``, ``doc`` with doc_id and text).

    Returns one row per input row: row_id, keep_id (greatest doc_id of the
    group), group_size, kept.  Null text equals empty text.  Null ids are the
    least; among rows that share the greatest id, one stays.
    """
    body = _bytes("doc.text")
    start, width, decided = 0, FIRST_DIGIT_BYTES, []
    undecided = rows.select("row_id", F.lit(0).cast("bigint").alias("group_id"))
    while True:
        digits = (rows.where(F.octet_length(body) >= start)
                  .select("row_id", F.col("doc.doc_id").alias("doc_id"),
                          F.substring(body, start + 1, width).alias("digit"))
                  .join(undecided, "row_id"))
        groups = digits.groupBy("group_id", "digit").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row_id")).alias("keep"))
        split = saved(
            digits.drop("doc_id").join(groups, ["group_id", "digit"]).select(
                "row_id", F.col("keep.row_id").alias("group_id"), F.col("keep.doc_id").alias("keep_id"),
                "group_size", ((F.col("group_size") > 1) & (F.octet_length("digit") == width)).alias("open")),
            "radix-pass")
        decided.append(split.where(~F.col("open")))
        undecided = split.where("open").select("row_id", "group_id")
        if undecided.isEmpty():
            break
        start, width = start + width, width * WIDENING
    return reduce(DataFrame.unionAll, decided).select(
        "row_id", "keep_id", "group_size", (F.col("row_id") == F.col("group_id")).alias("kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts, all columns kept; of equal texts the greatest doc_id stays.

    Only the first bytes of all documents are shuffled, and then the texts of
    those that share them with others.
    """
    rows = numbered(docs)
    begun = rows.select("row_id", F.substring(_bytes("doc.text"), 1, FIRST_DIGIT_BYTES).alias("digit"))
    shared = saved(begun.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digit"), "shared-beginnings")
    alike = saved(only(rows, saved(begun.join(shared, "digit", "left_semi").select("row_id"), "alike")), "alike-documents")
    dropped = saved(exact_groups(alike).where("not kept").select("row_id"), "copies")
    discard(alike)
    return without(rows, dropped).select("doc.*")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which copy stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.sha2(_bytes(), 256).alias("text_sha256"))
    alone, rows = split_by_first_digit(docs)
    single = alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
                          F.lit(True).alias("kept"), "text_sha256")
    grouped = rows.select("row_id", "doc.doc_id", "doc.text_sha256").join(exact_groups(rows), "row_id")
    return single.unionAll(grouped.select(*single.columns))
