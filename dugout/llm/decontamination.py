"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

Items are partitioned by their number of word shingles; each partition has as
many hash functions as its sizes need.  The minimum of an item under one
function is a random one of its shingles, and a document holds it with
probability equal to the item's containment in the document, however long the
document is.  Documents that hold enough of an item's minima are candidates;
their containment is then counted exactly.  A document matches an item when it
holds at least 80 % of the item's different shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import bounded_broadcast, numbered, only, saved, shingles, without, word_hashes
from dugout.sources.tables import read_table

CONTAINMENT = 0.8
MOST_FUNCTIONS = 32
NEEDED_SHARE = 0.25


def item_minima(items: DataFrame) -> DataFrame:
    """The MinHash minima of items (item, shingles): item, shingle, functions (that chose it), needed."""
    size_class = F.ceil(F.log2(F.size("shingles"))).cast("int")
    functions = F.least(F.lit(MOST_FUNCTIONS), F.pow(F.lit(2), size_class).cast("int"))
    drawn = (items.withColumn("n_functions", functions)
             .select("item", "n_functions", F.explode("shingles").alias("shingle"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("n_functions"))).alias("function"))
             .groupBy("item", "n_functions", "function")
             .agg(F.min_by("shingle", F.xxhash64("shingle", "function")).alias("shingle")))
    return drawn.groupBy("item", "shingle").agg(
        F.count(F.lit(1)).alias("functions"), F.first(F.ceil(F.col("n_functions") * NEEDED_SHARE)).alias("needed"))


def benchmark_matches(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per numbered document and benchmark item it holds: row_id, item_id, containment.

    Texts are compared as lower-case words.  Items without words match
    nothing; an item of fewer than five words is one shingle and matches only
    documents of the same few words.  Every row of ``benchmark`` is an item of
    its own, whatever its item_id; null ids are returned as null.
    """
    given = numbered(benchmark.select("item_id", "text"), "benchmark")
    items = saved(given.select(F.col("row_id").alias("item"), F.col("doc.item_id").alias("item_id"),
                               F.array_distinct(shingles(word_hashes(F.col("doc.text")))).alias("shingles"))
                  .where(F.size("shingles") > 0), "benchmark-items")
    minima = saved(item_minima(items), "benchmark-minima")
    hashed = rows.select("row_id", word_hashes(F.col("doc.text")).alias("hashes"))
    found = (hashed.select("row_id", F.explode(shingles(F.col("hashes"))).alias("shingle"))
             .join(bounded_broadcast(minima), "shingle")
             .groupBy("row_id", "item", "needed", "shingle").agg(F.first("functions").alias("functions")))
    candidates = saved(found.groupBy("row_id", "item", "needed").agg(F.sum("functions").alias("held"))
                       .where("held >= needed").select("row_id", "item"), "candidates")
    ids = saved(candidates.select("row_id").distinct(), "candidate-documents")
    held = (only(rows, ids).select("row_id", word_hashes(F.col("doc.text")).alias("hashes"))
            .select("row_id", F.array_distinct(shingles(F.col("hashes"))).alias("held")))
    share = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    return (held.join(candidates, "row_id").join(items, "item").select("row_id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= CONTAINMENT))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    rows = numbered(docs)
    leaked = saved(benchmark_matches(rows, benchmark).select("row_id").distinct(), "contaminated")
    return without(rows, leaked).select("doc.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how much of it."""
    rows = numbered(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    matches = saved(benchmark_matches(rows, read_table(spark, sf_dir, "benchmark")), "leaks")
    return (only(rows, matches).select("row_id", "doc.doc_id").join(matches, "row_id")
            .select("doc_id", "item_id", "containment"))
