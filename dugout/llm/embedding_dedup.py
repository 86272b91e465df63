"""Near-duplicate embeddings: all pairs of a label whose cosine is at least 0.93.

Equal vectors are compared once.  The others of a label are dealt into tiles of
bounded size, and every pair of tiles is one piece of work.  Inside it, vectors
are turned so that the leading dimensions carry the most of their length
(principal components).  A pair's product is summed over the leading dimensions
first.  What the other dimensions can add is at most the product of the two
remaining lengths, so most pairs are given up early.  The rest are settled in
double precision.

Links are counted, not listed: a piece of work returns each vector's number of
links and one link to the group that it found for it, which keeps the groups
connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import discard, numbered, saved
from dugout.llm.near_dedup import connected
from dugout.llm.vector_codes import usable
from dugout.sources.tables import read_table

SIMILARITY = 0.93
TILE_NUMBERS = 1 << 20  # components of a tile: 16,384 vectors of 64
LEADING_SHARE = 4  # a quarter of the dimensions is summed for all pairs, the others in steps
PRODUCTS_AT_ONCE = 1 << 21
PAIRS_AT_ONCE = 1 << 16
ROUNDING = 1e-4  # of single precision, in which pairs are given up


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("all vectors must have the same number of components")
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lengths), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The directions (columns) in which all vectors have the most length, greatest first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column("embedding"))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    # One row per pair of dimensions, however many vectors there are.
    sums = vectors.select("embedding").mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value")).collect()
    square = np.zeros(len(sums))
    for place, value in sums:
        square[place] = value
    return np.linalg.eigh(square.reshape(int(len(sums) ** 0.5), -1))[1][:, ::-1]


class Turned:
    """Vectors along the principal axes, with their remaining lengths after each step of dimensions."""

    def __init__(self, rows: np.ndarray, axes: np.ndarray):
        self.rows, turned = rows, rows @ axes
        step = max(1, -(-rows.shape[1] // LEADING_SHARE))
        starts = range(0, rows.shape[1], step)
        self.steps = [turned[:, s:s + step].astype(np.float32) for s in starts]
        rest = [np.sqrt((turned[:, s + step:] ** 2).sum(axis=1)).astype(np.float32) for s in starts]
        self.rest = rest
        self.first = np.column_stack([self.steps[0], rest[0]])  # one product gives the sum so far plus its bound


def similar_pairs(left: Turned, right: Turned, within: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all pairs with a cosine of at least 0.93; ``within`` one tile, each pair once."""
    block = max(1, PRODUCTS_AT_ONCE // max(1, len(right.rows)))
    for start in range(0, len(left.rows), block):
        reach = left.first[start:start + block] @ right.first.T
        i, j = np.nonzero(reach >= SIMILARITY - ROUNDING)
        i += start
        if within:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
            sums = np.einsum("ij,ij->i", left.steps[0][a], right.steps[0][b])
            for x, y, rest_x, rest_y in zip(left.steps[1:], right.steps[1:], left.rest[1:], right.rest[1:], strict=True):
                sums = sums + np.einsum("ij,ij->i", x[a], y[b])
                going = sums + rest_x[a] * rest_y[b] >= SIMILARITY - ROUNDING
                a, b, sums = a[going], b[going], sums[going]
            exact = np.einsum("ij,ij->i", left.rows[a], right.rows[b]) >= SIMILARITY
            if exact.any():
                yield a[exact], b[exact]


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked members the least group of both, until no link leads to another group."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group[:] = group[group]


def tile_links(table: pa.Table, axes: np.ndarray) -> pa.Table:
    """row_id, links and a linked row_id for the vectors of one or two tiles that have links.

    ``links`` counts the rows linked, ``copies`` of equal vectors included.
    """
    tiles = table.column("tile").to_numpy()
    order = np.argsort(tiles, kind="stable")
    table, tiles = table.take(pa.array(order)), tiles[order]
    rows, high = _matrix(table.column("embedding")), table.column("high")[0].as_py()
    cut = int(np.searchsorted(tiles, high))
    across = table.column("low")[0].as_py() < high
    copies, ids = table.column("copies").to_numpy(), table.column("row_id").to_numpy()
    links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if across:
        pairs = ((a, b + cut) for a, b in similar_pairs(Turned(rows[:cut], axes), Turned(rows[cut:], axes), False))
    else:
        tile = Turned(rows, axes)
        pairs = similar_pairs(tile, tile, True)
    for a, b in pairs:
        links += np.bincount(a, copies[b], len(rows)).astype(np.int64) + np.bincount(b, copies[a], len(rows)).astype(np.int64)
        _joined(group, a, b)
    found = np.flatnonzero(links)
    return pa.table({"row_id": ids[found], "links": links[found], "linked_id": ids[group[found]]})


def linked_vectors(distinct: DataFrame) -> DataFrame:
    """Links between different vectors, given as row_id, label, embedding and copies; see :func:`tile_links`.

    A vector may occur several times, once for each pair of tiles with links.
    """
    axes = principal_axes(distinct)
    tiles = F.ceil(F.count(F.lit(1)) * len(axes) / TILE_NUMBERS).cast("int")
    counts = saved(distinct.groupBy("label").agg(tiles.alias("tiles")), "tiles")
    dealt = distinct.join(counts, "label").withColumn("tile", F.pmod(F.xxhash64("row_id"), "tiles").cast("int"))
    # Every tile meets itself and each other tile once.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return (met.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
            .select("label", "low", "high", "tile", "row_id", "embedding", "copies")
            .groupBy("label", "low", "high")
            .applyInArrow(lambda table: tile_links(table, axes), "row_id bigint, links bigint, linked_id bigint"))


def near_duplicate_vectors(rows: DataFrame) -> DataFrame:
    """(row_id, class_id, n_links) for numbered embeddings (``doc`` with vec_id, label and embedding).

    ``n_links`` counts the other rows linked directly; class_id is a row_id of
    the class.  Vectors without a label, without length, or with a null or
    non-finite component link with nothing.
    """
    vector = F.col("doc.embedding")
    number = rows.schema["doc"].dataType["embedding"].dataType.elementType
    plain = F.transform(vector, lambda x: x + F.lit(0).cast(number))  # -0.0 and 0.0 are one value
    able = usable(vector) & F.col("doc.label").isNotNull() & F.exists(vector, lambda x: x != 0)
    usual = (rows.where(able).select("row_id", F.col("doc.label").alias("label"), plain.alias("embedding"))
             .select("*", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("vector")))
    heads = usual.groupBy("label", "vector").agg(F.min(F.struct("row_id", "embedding")).alias("head"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(heads.select("label", "vector", "head.*", "copies"), "distinct-vectors")
    if distinct.isEmpty():
        return rows.select("row_id", F.col("row_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    found = saved(linked_vectors(distinct), "vector-links")
    classes = connected(distinct, found.where("row_id != linked_id").select(F.col("row_id").alias("a"), F.col("linked_id").alias("b")))
    links = found.groupBy("row_id").agg(F.sum("links").alias("links"))
    known = saved(distinct.select("row_id", "label", "vector", "copies").join(classes, "row_id").join(links, "row_id", "left")
                  .select("label", "vector", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-vectors")
    discard(distinct, found)
    return (rows.select("row_id").join(usual.select("row_id", "label", "vector").join(known, ["label", "vector"]), "row_id", "left")
            .select("row_id", F.coalesce("class_id", "row_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of links, the least id of its class, and whether it is that one."""
    rows = numbered(read_table(spark, sf_dir, "embeddings").select("vec_id", "label", "embedding"), "embeddings")
    classes = saved(near_duplicate_vectors(rows).join(rows.select("row_id", "doc.vec_id"), "row_id"), "vector-classes")
    least = saved(classes.groupBy("class_id").agg(F.min("vec_id").alias("component_id")), "least-ids")
    return (classes.join(least, "class_id")
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))
