"""Near-duplicate detection with ProbMinHash signatures, banding and exact verification.

A document is a bag of five-word shingles, weighted by 1 + ln(count).  Every
shingle is a Poisson process whose rate is its weight: its points arrive after
exponential waits and hit random registers, and a register keeps the shingle
that arrived first.  A shingle stops as soon as its next point is later than
all registers of its document.  Two documents agree in a register with their
probability Jaccard similarity.

Registers are grouped into bands.  Documents that agree in a band are first
compared with one leader, the one that shares most bands with others: copies
with different edits are closest to the text they were all made from.  A pair
is linked when the exact Jaccard similarity of its shingle sets is at least
0.8, and linked documents form classes.  Documents that share a band but are in
different classes are then compared too, inside the join, so that only links
become rows and no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import discard, numbered, only, saved, shingles, without, word_hashes
from dugout.sources.tables import read_table

SIMILARITY = 0.8
BANDS = 24
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
SHINGLES_AT_ONCE = 250_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """ProbMinHash registers, one row per document, from (document, shingle, weight) triples."""
    times = np.full(docs * REGISTERS, np.inf)
    first = np.zeros(docs * REGISTERS, dtype=np.uint64)
    arrival, state = np.zeros(len(owner)), shingle.copy()
    while len(owner):
        state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
        arrival = arrival - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weight
        register = owner * REGISTERS + (_mixed(state) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, register, arrival)
        won = times[register] == arrival
        first[register[won]] = shingle[won]
        latest = times.reshape(docs, REGISTERS).max(axis=1)
        going = arrival < latest[owner]
        owner, shingle, weight, arrival, state = owner[going], shingle[going], weight[going], arrival[going], state[going]
    return first.reshape(docs, REGISTERS)


def band_keys(texts: DataFrame) -> DataFrame:
    """row_id and bands (a key per band) of texts given as ``row_id, shingles``; texts without words are left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("shingles")), 0))
            sizes = batch.column("shingles").value_lengths().to_numpy()
            groups = np.cumsum(sizes) // SHINGLES_AT_ONCE
            for start, end in zip(*(np.searchsorted(groups, np.unique(groups), side) for side in ("left", "right")), strict=True):
                part = batch.slice(start, end - start)
                owner = np.repeat(np.arange(end - start), sizes[start:end])
                values = part.column("shingles").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                order = np.lexsort((values, owner))
                owner, values = owner[order], values[order]
                new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])))
                counts = np.diff(np.append(new, len(values)))
                registers = signatures(owner[new], values[new], 1 + np.log(counts), end - start)
                keys = np.zeros((end - start, BANDS), dtype=np.uint64)
                for i in range(BAND_REGISTERS):
                    keys = _mixed(keys + registers[:, i::BAND_REGISTERS] + np.uint64(i + 1))
                keys = keys.view(np.int64).ravel()
                offsets = pa.array(np.arange(end - start + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays([part.column("row_id"), pa.ListArray.from_arrays(offsets, pa.array(keys))],
                                                 names=["row_id", "bands"])

    return texts.mapInArrow(sign, "row_id bigint, bands array<bigint>")


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(row_id, class_id) for every node: the least row_id it is linked to (a, b), directly or not.

    Each round gives a node the least label among its neighbours and then that
    label's own label, so chains shorten quickly.
    """
    both = saved(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label"))
    while True:
        labels = saved(labels, "labels")
        near = (both.join(labels.select(F.col("a").alias("b"), "label"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        stepped = labels.join(near, "a").select("a", F.least("label", "near").alias("next"), "label")
        further = labels.select(F.col("a").alias("next"), F.col("label").alias("jump"))
        moved = saved(stepped.join(further, "next").select("a", F.least("next", "jump").alias("label"),
                                                           (F.least("next", "jump") < F.col("label")).alias("moved")), "labels")
        labels = moved.select("a", "label")
        if moved.where("moved").isEmpty():
            break
    return (nodes.select("row_id").join(labels.withColumnRenamed("a", "row_id"), "row_id", "left")
            .select("row_id", F.coalesce("label", "row_id").alias("class_id")))


def shingle_sets(ids: DataFrame, rows: DataFrame) -> DataFrame:
    """row_id and ``held``, the different shingles of its text, for the rows with the given stored ids."""
    return saved(only(rows, ids).select("row_id", word_hashes(F.col("doc.text")).alias("hashes"))
                 .select("row_id", F.array_distinct(shingles(F.col("hashes"))).alias("held")), "shingle-sets")


def alike(a: Column, b: Column) -> Column:
    """Whether two sets have a Jaccard similarity of at least 0.8; sizes too different settle it early."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (small >= SIMILARITY * large) & (shared >= SIMILARITY * (small + large - shared))


def similar(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are alike."""
    sets = shingle_sets(saved(pairs.select(F.explode(F.array("a", "b")).alias("row_id")).distinct(), "paired"), rows)
    found = saved(pairs.join(sets.select(F.col("row_id").alias("a"), F.col("held").alias("of_a")), "a")
                  .join(sets.select(F.col("row_id").alias("b"), F.col("held").alias("of_b")), "b")
                  .where(alike(F.col("of_a"), F.col("of_b"))).select("a", "b"), "links")
    discard(sets)
    return found


def links_across(open_rows: DataFrame, sets: DataFrame, bands: DataFrame) -> DataFrame:
    """Links (a, b) between different classes among rows (band, key, row_id, class_id, main) that share a band.

    ``main`` is the class with the most rows in the band.  Every link between
    classes has a row outside it, so only these rows are compared with all
    others.  A pair is compared in the first band that it shares.
    """
    full = open_rows.join(sets, "row_id").join(bands, "row_id")
    left, right = (full.select("band", "key", *[F.col(c).alias(f"{c}_{side}") for c in ("row_id", "class_id", "held", "bands", "main")])
                   for side in "ab")
    first_shared = F.array_position(F.zip_with("bands_a", "bands_b", lambda a, b: a == b), True) == left["band"] + 1
    once = (F.col("class_id_b") == F.col("main_b")) | (F.col("class_id_a") < F.col("class_id_b"))
    return (left.where("class_id_a != main_a")
            .join(right, (left["band"] == right["band"]) & (left["key"] == right["key"])
                      & (F.col("class_id_a") != F.col("class_id_b")) & once & first_shared
                      & alike(F.col("held_a"), F.col("held_b")))
            .select(F.least("row_id_a", "row_id_b").alias("a"), F.greatest("row_id_a", "row_id_b").alias("b")))


def near_duplicate_classes(rows: DataFrame) -> DataFrame:
    """(row_id, class_id) for numbered rows: class_id is the least row_id of the class.

    Texts with the same words in the same order are one text from the start.
    Texts without words are alike only to each other.
    """
    worded = rows.select("row_id", F.col("doc.text").alias("text")).select("row_id", word_hashes(F.col("text")).alias("hashes"))
    same = F.struct(F.xxhash64("hashes"), F.xxhash64(F.lit(1), "hashes"), F.size("hashes")).alias("words")
    texts = saved(worded.select("row_id", same), "texts")
    firsts = texts.groupBy("words").agg(F.min("row_id").alias("first"))
    member = saved(texts.join(firsts, "words").select("row_id", "first"), "members")
    chosen = without(worded, saved(member.where("row_id != first").select("row_id"), "same-words"))
    bands = saved(band_keys(chosen.select("row_id", shingles(F.col("hashes")).alias("shingles"))), "bands")
    keyed = bands.select("row_id", F.posexplode("bands").alias("band", "key"))
    sizes = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(keyed.join(sizes, ["band", "key"]), "shared-bands")
    central = shared.groupBy("row_id").agg(F.sum(F.log("n")).alias("weight"))
    leaders = (shared.join(central, "row_id").groupBy("band", "key")
               .agg(F.max(F.struct("weight", "row_id"))["row_id"].alias("a")))
    led = shared.join(leaders, ["band", "key"])
    pair = F.least("a", "row_id").alias("a"), F.greatest("a", "row_id").alias("b")
    links = similar(saved(led.where("a != row_id").select(*pair).distinct(), "pairs"), rows)
    classes = saved(connected(bands, links), "classes")

    placed = saved(shared.select("band", "key", "row_id").join(classes, "row_id"), "placed")
    mixed = saved(placed.groupBy("band", "key", "class_id").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("band", "key").agg(F.count(F.lit(1)).alias("classes"), F.max(F.struct("n", "class_id"))["class_id"].alias("main"))
                  .where("classes > 1").select("band", "key", "main"), "mixed-bands")
    open_rows = saved(placed.join(mixed, ["band", "key"]), "open-bands")
    sets = shingle_sets(saved(open_rows.select("row_id").distinct(), "open-documents"), rows)
    more = saved(links_across(open_rows, sets, bands), "links")
    discard(sets)
    final = connected(bands, links.unionAll(more)).withColumnRenamed("row_id", "first")
    return (member.join(final, "first", "left")
            .select("row_id", F.coalesce("class_id", "first").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, all columns kept: the one with the greatest doc_id.

    Null ids are the least; of rows that share the greatest id one stays.
    """
    rows = numbered(docs)
    classes = saved(near_duplicate_classes(rows), "classes")
    several = saved(classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("class_id"), "large-classes")
    members = saved(classes.join(several, "class_id"), "class-members")
    known = only(rows.select("row_id", F.col("doc.doc_id").alias("doc_id")), members).join(members, "row_id")
    stay = known.groupBy("class_id").agg(F.max(F.struct("doc_id", "row_id"))["row_id"].alias("row_id"))
    dropped = saved(members.join(stay, ["class_id", "row_id"], "left_anti").select("row_id"), "near-copies")
    return without(rows, dropped).select("doc.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its near-duplicate class: the doc_id that stands for it, and its size."""
    rows = numbered(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    classes = saved(near_duplicate_classes(rows), "classes").join(rows.select("row_id", "doc.doc_id"), "row_id")
    heads = classes.groupBy("class_id").agg(F.min("doc_id").alias("class_doc_id"), F.count(F.lit(1)).alias("class_size"))
    return classes.join(heads, "class_id").select("doc_id", "class_doc_id", "class_size")
