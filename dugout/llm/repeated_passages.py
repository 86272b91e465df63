"""Removes every passage of 200 bytes or more that also occurs elsewhere.

A window is the first 200 bytes of a suffix of a document.  Instead of sorting
all suffixes of the corpus in one place, windows are dealt out by content: each
belongs to its anchor, the least-hashed short string inside it, and equal
windows have equal anchors.  Neighbouring windows with one anchor form a run.

Runs whose anchor occurs nowhere else are unique.  Runs equal as a whole, by a
128-bit digest, are repeated as a whole.  Only one copy of each remaining run is
sent, as text, to the task of its anchor.  There, the suffixes that begin at the
anchors are sorted, and so are the texts before the anchors, read backwards.
Both are merge sorts in which a binary search over prefix hashes finds how far
two suffixes agree, so a comparison takes a few steps however long they are.
Finished orders are verified by their bytes.  Two windows are equal when they
agree far enough on both sides of their anchors.  An anchor with more different
runs than a task should hold has its windows dealt out by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import discard, filled, numbered, only, saved, text_slices, without
from dugout.llm.near_dedup import _mixed
from dugout.sources.tables import read_table

PASSAGE_BYTES = 200
ANCHOR_BYTES = 40
RUNS_A_TASK = 10_000
SLICE_BYTES = 2 << 20
# Holds any place in a slice; the same for all slices, so that equal windows have equal anchors.
PLACE_BITS = np.uint64(22)
BYTE_VALUES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2 ** 64)


class PrefixHashes:
    """Hashes of any stretch of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, BASE, dtype=np.uint64)
        self.back = np.full(n + 1, BASE_INVERSE, dtype=np.uint64)
        powers[0] = self.back[0] = 1
        powers, self.back = np.multiply.accumulate(powers), np.multiply.accumulate(self.back)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys, from running minima of blocks in both directions."""
    n = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray | list[bytes]]:
    """Runs of windows with one anchor, over texts laid end to end.

    Returns text, start, windows, anchor (its hash), lead (bytes of the run
    before the anchor) and digest (of the run's bytes).  The data must be
    shorter than 2 ** PLACE_BITS.
    """
    none = {k: np.empty(0, dtype=np.int64) for k in ("text", "start", "windows", "anchor", "lead")} | {"digest": []}
    if len(data) < PASSAGE_BYTES:
        return none
    hashes = PrefixHashes(data)
    last = len(data) - ANCHOR_BYTES + 1
    keys = hashes.of(slice(0, last), slice(ANCHOR_BYTES, None))
    ranked = (keys >> PLACE_BITS << PLACE_BITS) | np.arange(last, dtype=np.uint64)
    places = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    anchor = (_least_in_windows(ranked, PASSAGE_BYTES - ANCHOR_BYTES + 1) & places).astype(np.int64)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + PASSAGE_BYTES <= ends[text])
    if not len(inside):
        return none
    new = np.append(True, (anchor[inside][1:] != anchor[inside][:-1]) | (text[inside][1:] != text[inside][:-1]))
    first = inside[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(inside)))
    held = memoryview(data)
    stretches = zip(first.tolist(), (first + windows + PASSAGE_BYTES - 1).tolist(), strict=True)
    return {"text": text[first], "start": first - (ends - sizes)[text[first]], "windows": windows,
            "anchor": keys[anchor[first]].view(np.int64), "lead": anchor[first] - first,
            "digest": [blake2b(held[i:j], digest_size=16).digest() for i, j in stretches]}


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = [t.encode("utf-8", "surrogatepass") for t in column.to_pylist()]
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        data, sizes = _bytes_of(batch.column("text"))
        # Only a single text can be longer than a slice; its parts overlap, so that each window is whole in one of them.
        for begin in range(0, max(len(data), 1), SLICE_BYTES):
            part = data[begin:begin + SLICE_BYTES + PASSAGE_BYTES - 1]
            runs = anchored_runs(part, sizes if len(data) <= SLICE_BYTES else np.array([len(part)]))
            row = batch.column("row_id").take(pa.array(runs.pop("text")))
            runs["start"] = runs["start"] + begin
            yield pa.RecordBatch.from_arrays([row, *map(pa.array, runs.values())], names=["row_id", *runs]).cast(
                pa.schema([("row_id", pa.int64()), *[(k, pa.binary() if k == "digest" else pa.int64()) for k in runs]]))


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        rows = []
        for row, text, runs in zip(*(batch.column(c).to_pylist() for c in ("row_id", "text", "runs")), strict=True):
            data = text.encode("utf-8", "surrogatepass")
            rows += [{"row_id": row, **r, "passage": data[r["start"]:r["start"] + r["windows"] + PASSAGE_BYTES - 1]} for r in runs]
        if rows:
            yield pa.RecordBatch.from_pylist(rows).select(["row_id", "start", "anchor", "lead", "passage"])


def hashed_windows(passages: list[bytes]) -> tuple[np.ndarray, ...]:
    """The passages' bytes end to end and, for every window, its passage, offset there, start in the bytes and hash."""
    data = np.frombuffer(b"".join(passages), dtype=np.uint8)
    sizes = np.fromiter(map(len, passages), dtype=np.int64, count=len(passages))
    counts = sizes - PASSAGE_BYTES + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (np.cumsum(sizes) - sizes)[owner] + offset
    return data, owner, offset, start, PrefixHashes(data).of(start, start + PASSAGE_BYTES)


def _common_lengths(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on agree, ``most`` at most, by binary search."""
    sums, sums_a, sums_b, back_a, back_b = hashes.sums, hashes.sums[a], hashes.sums[b], hashes.back[a], hashes.back[b]
    low, high = np.zeros_like(most), most
    for _ in range(PASSAGE_BYTES.bit_length()):
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - sums_a) * back_a == (sums[b + middle] - sums_b) * back_b
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def merge_sorted(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The order of the suffixes data[start:start + size], by their hashes.

    Sorted stretches of 1, 2, 4 ... suffixes are merged in pairs, all pairs at
    once: every suffix finds its place in the other stretch by binary search.
    """
    hashes, data = PrefixHashes(data), np.append(data, 0).astype(np.int16)

    def compared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        most = np.minimum(size[a], size[b])
        common = _common_lengths(hashes, start[a], start[b], most)
        return np.sign(np.where(common == most, size[a] - size[b], data[start[a] + common] - data[start[b] + common]))

    n, width = len(start), 1
    order, place = np.arange(n), np.arange(n)
    while width < n:
        own = place // width
        other = np.minimum((own ^ 1) * width, n)
        low, high = other.copy(), np.minimum(other + width, n)
        while len(still := np.flatnonzero(low < high)):
            middle = (low[still] + high[still]) // 2
            # Of equal suffixes, those of the first stretch stay first.
            ahead = compared(order[middle], order[still]) < own[still] % 2
            low[still] = np.where(ahead, middle + 1, low[still])
            high[still] = np.where(ahead, high[still], middle)
        merged = np.zeros_like(order)
        merged[own // 2 * 2 * width + place - own * width + low - other] = order
        order, width = merged, 2 * width
    return order


def sorted_suffixes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes' order, and how many bytes each shares with the next; sizes are ``PASSAGE_BYTES`` at most.

    Bytes decide: an order that unequal texts with equal hashes have spoilt is made anew without hashes.
    """
    views = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(PASSAGE_BYTES, dtype=np.uint8)), PASSAGE_BYTES)

    def neighbours(order: np.ndarray) -> tuple[np.ndarray, bool]:
        texts, sizes = views[start[order]], size[order]
        differs = texts[1:] != texts[:-1]
        first = np.where(differs.any(axis=1), differs.argmax(axis=1), PASSAGE_BYTES)
        shorter = np.minimum(sizes[1:], sizes[:-1])
        each, at = np.arange(len(first)), np.minimum(first, PASSAGE_BYTES - 1)
        rising = np.where(first >= shorter, sizes[:-1] <= sizes[1:], texts[:-1][each, at] < texts[1:][each, at])
        return np.minimum(first, shorter), bool(rising.all())

    order = merge_sorted(data, start, size)
    common, right = neighbours(order)
    if not right or not np.bincount(order, minlength=len(start)).all():
        texts = [data[i:i + n].tobytes() for i, n in zip(start.tolist(), size.tolist(), strict=True)]
        order = np.array(sorted(range(len(texts)), key=texts.__getitem__))
        common, _ = neighbours(order)
    return order, common


def repeated_windows(passages: list[bytes], leads: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(passage, offset) of every window that occurs twice or more among the passages.

    ``leads`` says how many bytes of a passage lie before its anchor.  Equal
    windows have their anchors at the same place, so they agree from the anchor
    on and, backwards, before it.
    """
    data = np.frombuffer(b"".join(passages), dtype=np.uint8)
    sizes = np.fromiter(map(len, passages), dtype=np.int64, count=len(passages))
    lead = np.array(leads, dtype=np.int64)
    rest, anchor = sizes - lead, np.cumsum(sizes) - sizes + lead
    after = sorted_suffixes(data, anchor, np.minimum(rest, PASSAGE_BYTES))
    before = sorted_suffixes(data[::-1], len(data) - anchor, np.minimum(lead, PASSAGE_BYTES))

    def classes(order: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
        """One number for all suffixes that share their first ``length`` bytes."""
        of = np.empty(len(order), dtype=np.int64)
        of[order] = np.append(0, np.cumsum(common < length))
        return of

    found = np.zeros((len(sizes), PASSAGE_BYTES - ANCHOR_BYTES + 1), dtype=bool)
    for ahead in range(PASSAGE_BYTES - ANCHOR_BYTES + 1):
        fits = np.flatnonzero((lead >= ahead) & (rest >= PASSAGE_BYTES - ahead))
        if len(fits) > 1:
            kind = (classes(*after, PASSAGE_BYTES - ahead) * len(sizes) + classes(*before, ahead))[fits]
            order = np.argsort(kind)
            same = kind[order][1:] == kind[order][:-1]
            again = fits[order[np.append(same, False) | np.append(False, same)]]
            found[again, lead[again] - ahead] = True
    return np.nonzero(found)


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive ordered by anchor; whole groups are judged together, many small ones at once."""

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        owner, offset = repeated_windows([r[2] for r in rows], [r[4] for r in rows])
        new = np.append(True, (np.diff(owner) != 0) | (np.diff(offset) != 1))[:len(owner)]
        first = np.flatnonzero(new)
        of = owner[first]
        return pa.RecordBatch.from_pydict({
            "row_id": np.array([r[0] for r in rows], dtype=np.int64)[of],
            "start": np.array([r[1] for r in rows], dtype=np.int64)[of] + offset[first],
            "windows": np.diff(np.append(first, len(owner)))})

    held: list[tuple] = []
    for batch in batches:
        for r in zip(*(batch.column(c).to_pylist() for c in ("row_id", "start", "passage", "anchor", "lead")), strict=True):
            if len(held) >= 5000 and r[3] != held[-1][3]:
                yield judged(held)
                held = []
            held.append(r)
    if held:
        yield judged(held)


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "passage", SLICE_BYTES):
        _, owner, offset, _, hashed = hashed_windows(batch.column("passage").to_pylist())
        of = pa.array(owner)
        yield pa.RecordBatch.from_pydict({"row_id": batch.column("row_id").take(of), "start": batch.column("start").take(of),
                                          "offset": offset.astype(np.int32), "hash": hashed.view(np.int64)})


def windows_repeated_anywhere(passages: DataFrame) -> DataFrame:
    """row_id, start and windows (1) of every window that occurs twice or more among stored passages.

    Windows are counted by their hashes first; only those whose hash occurs
    again are cut out and counted by their bytes.
    """
    hashed = passages.mapInArrow(_hash_windows, "row_id bigint, start bigint, offset int, hash bigint")
    again = saved(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    close = hashed.join(again, "hash").groupBy("row_id", "start").agg(F.collect_list("offset").alias("offsets"))
    cut = saved(passages.join(close, ["row_id", "start"]).select("row_id", "start", "passage", F.explode("offsets").alias("offset"))
                .select("row_id", (F.col("start") + F.col("offset")).alias("start"),
                        F.substr("passage", F.col("offset") + 1, F.lit(PASSAGE_BYTES)).alias("window")), "close-windows")
    same = saved(cut.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"), "repeated-windows")
    return cut.join(same, "window").select("row_id", "start", F.lit(1).cast("bigint").alias("windows"))


def repeated_stretches(rows: DataFrame) -> DataFrame:
    """row_id and ``found``: where windows that also occur elsewhere start (start, windows), over numbered rows.

    The result is stored, and the working tables behind it are deleted.
    """
    working: list[DataFrame] = []

    def kept(table: DataFrame, label: str) -> DataFrame:
        working.append(saved(table, label))
        return working[-1]

    texts = rows.select("row_id", filled(F.col("doc.text")).alias("text"))
    runs = saved(texts.where(F.octet_length("text") >= PASSAGE_BYTES).mapInArrow(
        _find_runs, "row_id bigint, start bigint, windows bigint, anchor bigint, lead bigint, digest binary"), "runs")
    # Keys are stored before they are joined: only then does Spark split a frequent key over several tasks.
    anchors = saved(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    shared = kept(runs.join(anchors, "anchor"), "shared-runs")
    discard(runs, anchors)
    kinds = kept(shared.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_id", "start", "windows", "lead")).alias("one")), "kinds-of-runs")
    whole = shared.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select("row_id", "start", "windows")

    def passages(anchors: DataFrame) -> DataFrame:
        wanted = (kinds.join(anchors.select("anchor"), "anchor").select("one.*", "anchor")
                  .groupBy("row_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "lead")).alias("runs")))
        wanted = kept(wanted, "wanted-runs")
        return only(texts, wanted).join(wanted, "row_id").mapInArrow(_cut_runs, "row_id bigint, start bigint, anchor bigint, lead bigint, passage binary")

    mixed = kept(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "mixed-anchors")
    some = (passages(mixed.where(F.col("kinds") <= RUNS_A_TASK)).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_judge_runs, "row_id bigint, start bigint, windows bigint"))
    frequent = mixed.where(F.col("kinds") > RUNS_A_TASK)
    if not frequent.isEmpty():
        some = some.unionAll(windows_repeated_anywhere(kept(passages(frequent), "frequent-passages")))
    found = whole.unionAll(some).groupBy("row_id").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    found = saved(found, "repeated-stretches")
    discard(*working)
    return found


def remove_repeats(rows: DataFrame) -> DataFrame:
    """One row per numbered row: row_id, kept (the remaining bytes), n_bytes, n_removed, n_spans.

    Null text is empty.  What remains may not be valid text, as bytes are cut
    wherever a repeat begins or ends.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            for row, text, found in zip(*(batch.column(c).to_pylist() for c in ("row_id", "text", "found")), strict=True):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                for s in found or ():
                    depth[s["start"]] += 1
                    depth[s["start"] + s["windows"] + PASSAGE_BYTES - 1] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                out.append({"row_id": row, "kept": data[~gone].tobytes(), "n_bytes": len(data), "n_removed": int(gone.sum()),
                            "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())})
            yield pa.RecordBatch.from_pylist(out)

    texts = rows.select("row_id", filled(F.col("doc.text")).alias("text"))
    stretches = repeated_stretches(rows)
    none = F.lit(None).cast(stretches.schema["found"].dataType)
    return (without(texts, stretches).withColumn("found", none).unionAll(only(texts, stretches).join(stretches, "row_id"))
            .mapInArrow(remove, "row_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps after repeated passages are removed."""
    rows = numbered(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kept = remove_repeats(rows).select("row_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return rows.select("row_id", "doc.doc_id").join(kept, "row_id").drop("row_id")
