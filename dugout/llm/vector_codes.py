"""Compresses vectors to one byte per part with codebooks learned from all of them.

Vectors are scaled to integers and cut into 16 parts.  Every part position has
a codebook of up to 64 entries, which starts with the vectors of least id and
is then refined: each part goes to its nearest entry, and each entry moves to
the mean of its parts.

Most parts stay with their entry.  To see that without measuring all distances,
every part keeps its closest entries with lower bounds of their distances, in
order, and one outer bound that holds for all other entries.  When entries move,
bounds shrink by as much.  Only entries whose bound is not above the distance to
the part's own entry are measured, in integers, so results are exact.  The
number of entries kept follows how many bounds the last round had to look at.

All sums are partial sums of tasks, and only codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import discard, saved
from dugout.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
MOST_KEPT = 8
LEAST_KEPT = 2
VECTORS_AT_ONCE = 1024
LARGEST = 1 << 24  # distances of integers up to here are exact in double precision
# Bounds are stored in 16 bits, as multiples of 1 / BOUND_STEPS, rounded down.
BOUND_STEPS = 16
FARTHEST = (1 << 16) - 1


def usable(vector: Column) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def as_integers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of (part, component) integers; all vectors need the same length, a multiple of 16."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths != dimensions).any():
        raise ValueError(f"all vectors must have {dimensions} components")
    whole = np.floor(flat * SCALE)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return whole.reshape(len(vectors), PARTS, dimensions // PARTS)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances (part, vector, entry) of ``parts`` (vector, part, component) to all entries."""
    x, c = parts.transpose(1, 0, 2), entries.transpose(0, 2, 1)
    return (x * x).sum(2)[:, :, None] - 2 * (x @ c) + (c * c).sum(1)[:, None, :]


class Closest:
    """The entries kept for the parts of some vectors: ids and lower bounds (part, vector, rank), and outer bounds."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, outer: np.ndarray):
        self.ids, self.bounds, self.outer = ids, bounds, outer

    @classmethod
    def measured(cls, squares: np.ndarray, kept: int) -> Closest:
        """From the squared distances to all entries; of equally near entries the first comes first."""
        order = np.argsort(squares, axis=-1, kind="stable")
        far = np.sqrt(np.take_along_axis(squares, order[..., :kept + 1], -1))
        outer = far[..., kept] if squares.shape[-1] > kept else np.full(far.shape[:-1], np.inf)
        return cls(order[..., :kept], far[..., :kept], outer)

    def moved(self, steps: np.ndarray) -> Closest:
        """Bounds after each entry moved by its step (part, entry)."""
        near = np.stack([steps[p][ids] for p, ids in enumerate(self.ids)])
        return Closest(self.ids, self.bounds - near, self.outer - steps.max(1)[:, None])

    def cut(self, kept: int) -> Closest:
        """Only the first entries; the outer bound then also covers the others."""
        if kept >= self.ids.shape[-1]:
            return self
        return Closest(self.ids[..., :kept], self.bounds[..., :kept], np.minimum(self.outer, self.bounds[..., kept:].min(-1)))

    def packed(self) -> list[bytes]:
        """One value per vector: ids in bytes, then bounds and outer bounds in 16 bits, each with its parts in order."""
        def low(distance: np.ndarray) -> np.ndarray:
            return np.clip(np.floor(distance * BOUND_STEPS), 0, FARTHEST).astype("<u2")

        bounds = np.concatenate([low(self.bounds), low(self.outer)[..., None]], -1)
        per_vector = [a.transpose(1, 0, 2).reshape(a.shape[1], -1) for a in (self.ids.astype(np.uint8), bounds)]
        return [ids.tobytes() + rest.tobytes() for ids, rest in zip(*per_vector, strict=True)]

    @classmethod
    def unpacked(cls, values: list[bytes]) -> Closest:
        """From packed values of equal length."""
        kept = (len(values[0]) // PARTS - 2) // 3
        rows = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)
        ids = rows[:, :PARTS * kept].reshape(-1, PARTS, kept).transpose(1, 0, 2).astype(np.int64)
        low = np.ascontiguousarray(rows[:, PARTS * kept:]).view("<u2").reshape(-1, PARTS, kept + 1).transpose(1, 0, 2) / BOUND_STEPS
        return cls(ids, low[..., :kept], low[..., kept])


def reassigned(parts: np.ndarray, entries: np.ndarray, steps: np.ndarray, closest: Closest) -> tuple[Closest, np.ndarray]:
    """The closest entries after the codebooks moved, the nearest first, and its squared distance (part, vector)."""
    near = closest.moved(steps)
    ids, bounds, outer = near.ids.copy(), near.bounds.copy(), near.outer.copy()
    x = parts.transpose(1, 0, 2)
    part = np.arange(PARTS)[:, None]

    def measure(p: np.ndarray, v: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((x[p, v] - entries[p, entry]) ** 2).sum(-1)

    first, best = ids[..., 0].copy(), ((x - entries[part, ids[..., 0]]) ** 2).sum(-1)
    bounds[..., 0] = np.sqrt(best)
    looked_at = 1
    for rank in range(1, ids.shape[-1]):
        p, v = np.nonzero(np.maximum(bounds[..., rank], 0) ** 2 <= best)
        if len(p) == 0:
            continue
        looked_at = rank + 1
        entry = ids[p, v, rank]
        square = measure(p, v, entry)
        bounds[p, v, rank] = np.sqrt(square)
        nearer = (square < best[p, v]) | ((square == best[p, v]) & (entry < first[p, v]))
        best[p[nearer], v[nearer]], first[p[nearer], v[nearer]] = square[nearer], entry[nearer]
    # An entry outside the kept ones could be as near: measure all entries of these parts.
    p, v = np.nonzero(np.maximum(outer, 0) ** 2 <= best)
    for one in np.unique(p):
        rows = v[p == one]
        squares = squared_distances(parts[rows, one:one + 1], entries[one:one + 1])
        again = Closest.measured(squares, ids.shape[-1])
        ids[one, rows], bounds[one, rows], outer[one, rows] = again.ids[0], again.bounds[0], again.outer[0]
        first[one, rows], best[one, rows] = again.ids[0][:, 0], squares[0].min(-1)
    # The nearest entry comes first, the others in the order of their bounds.
    order = np.argsort(np.where(ids == first[..., None], -1.0, bounds), axis=-1, kind="stable")
    found = Closest(np.take_along_axis(ids, order, -1), np.take_along_axis(bounds, order, -1), outer)
    return found.cut(max(LEAST_KEPT, looked_at)), best


def first_assignment(vectors: DataFrame, entries: np.ndarray) -> DataFrame:
    """Stores vec_id, label, the integer parts and the closest entries of each vector."""
    dimensions = entries.shape[0] * entries.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_AT_ONCE):
                rows = batch.slice(start, VECTORS_AT_ONCE)
                parts = as_integers(rows.column("embedding"), dimensions)
                closest = Closest.measured(squared_distances(parts, entries), MOST_KEPT)
                yield _state(rows, [p.tobytes() for p in parts.astype("<i4")], closest)

    return vectors.mapInArrow(assign, _state_schema(vectors))


def _state_schema(rows: DataFrame) -> str:
    types = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return f"vec_id {types['vec_id']}, label {types['label']}, parts binary, closest binary"


def _state(rows: pa.RecordBatch, parts: list[bytes] | pa.Array, closest: Closest) -> pa.RecordBatch:
    parts = parts if isinstance(parts, pa.Array) else pa.array(parts, pa.binary())
    return pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), parts, pa.array(closest.packed(), pa.binary())],
                                      names=["vec_id", "label", "parts", "closest"])


def _stored_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Closest]]:
    """Stored rows in slices that keep equally many entries."""
    for batch in batches:
        sizes = batch.column("closest").to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, sizes), int, len(batch))
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(batch)]
        for begin, end in zip(cuts, cuts[1:]):
            for start in range(begin, end, VECTORS_AT_ONCE):
                rows = batch.slice(start, min(VECTORS_AT_ONCE, end - start))
                parts = np.frombuffer(b"".join(rows.column("parts").to_pylist()), "<i4").reshape(len(rows), PARTS, -1)
                yield rows, parts.astype(np.float64), Closest.unpacked(rows.column("closest").to_pylist())


def next_assignment(state: DataFrame, entries: np.ndarray, steps: np.ndarray) -> DataFrame:
    """The stored rows with their closest entries after the codebooks moved."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts, closest in _stored_slices(batches):
            yield _state(rows, rows.column("parts"), reassigned(parts, entries, steps, closest)[0])

    return state.mapInArrow(assign, _state_schema(state))


def final_codes(state: DataFrame, entries: np.ndarray, steps: np.ndarray) -> DataFrame:
    """vec_id, label, code (an entry's number per part, in bytes) and error of every vector."""
    types = _state_schema(state).split(", parts")[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts, closest in _stored_slices(batches):
            found, squares = reassigned(parts, entries, steps, closest)
            codes = [c.tobytes() for c in found.ids[..., 0].T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(codes, pa.binary()),
                                              pa.array(squares.sum(0).astype(np.int64))], names=["vec_id", "label", "code", "error"])

    return state.mapInArrow(assign, f"{types}, code binary, error bigint")


def moved_entries(state: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    _, size, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(PARTS * size, np.int64), np.zeros((PARTS * size, width), np.int64)
        for _, parts, closest in _stored_slices(batches):
            place = (closest.ids[..., 0].T + np.arange(PARTS) * size).ravel()
            counts += np.bincount(place, minlength=len(counts))
            for i in range(width):
                sums[:, i] += np.bincount(place, parts[..., i].ravel(), len(counts)).astype(np.int64)
        used = np.flatnonzero(counts)
        offsets = pa.array(np.arange(len(used) + 1, dtype=np.int32) * width)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.ListArray.from_arrays(offsets, pa.array(sums[used].ravel()))],
                                         names=["place", "n", "sums"])

    totals = (state.select("parts", "closest").mapInArrow(add, "place bigint, n bigint, sums array<bigint>")
              .groupBy("place").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]))
    moved = entries.copy()
    for place, n, *sums in totals.collect():  # at most one row per codebook entry
        moved[place // size, place % size] = [s // n for s in sums]
    return moved


def compress(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors of ``embeddings`` (vec_id, label, embedding), and the codebooks.

    Returns vec_id, label, ``code`` (16 bytes) and ``error`` (squared distance
    to the entries coded), and the entries as an array (part, entry, component).
    Vectors that are null or hold a null or non-finite component are left out.
    With fewer than 64 vectors the codebooks are smaller; without any they are
    empty.
    """
    vectors = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")))
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").collect()
    if not seeds:
        return vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((PARTS, 0, 0))
    dimensions = len(seeds[0].embedding)
    if dimensions == 0 or dimensions % PARTS:
        raise ValueError(f"vectors need a multiple of {PARTS} components")
    entries = as_integers(pa.array([s.embedding for s in seeds]), dimensions).transpose(1, 0, 2)
    state = saved(first_assignment(vectors, entries), "vector-parts")
    for turn in range(ROUNDS):
        moved = moved_entries(state, entries)
        # Rounded up, so that bounds stay below the distances.
        steps, entries = np.sqrt(((moved - entries) ** 2).sum(-1)) + 1e-6, moved
        if turn < ROUNDS - 1:
            before, state = state, saved(next_assignment(state, entries, steps), "vector-parts")
            discard(before)
    return final_codes(state, entries, steps), entries


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding's code and error, the error of its label, and a digest of the codebooks."""
    codes, entries = compress(read_table(spark, sf_dir, "embeddings"))
    codes = saved(codes, "vector-codes")
    labels = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(str(int(x)) for x in entries.ravel()).encode()).hexdigest()
    return (codes.join(labels, codes["label"].eqNullSafe(labels["label"]))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
