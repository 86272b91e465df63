"""Packs tokenised documents into fixed-length training sequences with little padding.

Shortest-pack-first over the histogram of lengths: lengths are placed from the
longest to the shortest, each into the shortest open pack, and equal packs are
handled as one pattern with a count.  The plan therefore depends on the number
of different lengths (at most the sequence length), never on the number of
documents.  Documents then find their place by their rank among the documents
of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.common import bounded_broadcast, filled, saved, text_slices
from dugout.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
CACHED_CHUNKS = 300_000
CHUNKS_A_LINE = 100
SLICE_BYTES = 4 << 20
# One token of its own in the vocabulary, and rare in texts.
SEPARATOR = "•"
# A single stop or comma after a letter or digit, at the end of a chunk.
LAST_MARK = r"([\pL\pN])([.,])( |\n)"


class ChunkEncoder:
    """Token ids of texts, encoding each distinct blank-separated chunk once.

    The tokenizer drops white space and never joins characters across it, so
    chunks can be encoded on their own.  It also folds case and cuts between
    letters and marks, so doing both first leaves fewer distinct chunks.  New
    chunks are encoded in lines with a separator between them; chunks that hold
    the separator go alone.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.known: dict[str, np.ndarray] = {}

    def _encode_new(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if SEPARATOR not in c and len(self.mark) == 1]
        groups = [plain[i:i + CHUNKS_A_LINE] for i in range(0, len(plain), CHUNKS_A_LINE)]
        lines = self.tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(g) for g in groups], add_special_tokens=False)
        for group, line in zip(groups, lines, strict=True):
            ids = np.array(line.ids, dtype="<u4")
            cuts = np.flatnonzero(ids == self.mark[0])
            starts, ends = np.append(0, cuts + 1).tolist(), np.append(cuts, len(ids)).tolist()
            for chunk, a, b in zip(group, starts, ends, strict=True):
                self.known[chunk] = ids[a:b]
        plain = set(plain)
        for chunk in chunks:
            if chunk not in plain:
                self.known[chunk] = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and each text's number of ids."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring(pc.replace_substring_regex(texts, LAST_MARK, r"\1 \2\3"), "\n", " ")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        self._encode_new([c for c in chunks if c not in self.known])
        arrays = [self.known[c] for c in chunks]
        sizes = np.fromiter(map(len, arrays), dtype=np.int64, count=len(arrays))
        ids = np.concatenate(arrays) if arrays else np.empty(0, dtype="<u4")
        picked = coded.indices.to_numpy()
        taken = sizes[picked]
        ends = np.cumsum(taken)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[picked] - (ends - taken), taken)
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        totals = np.append(0, ends)[bounds]
        return ids[where], np.diff(totals)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``sequence_tokens`` ids.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens, ids (binary, little-endian unsigned 32-bit) and within (how many
    pieces of the same length the task cut before).  Every document
    ends with the end id, so null and empty texts give one piece of one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, sizes = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), END_ID).astype("<u4")
            sizes = sizes + 1
            pieces = -(-sizes // sequence_tokens)
            row = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_tokens
            length = np.minimum(sizes[row] - start, sequence_tokens)
            offsets = np.append(0, np.cumsum(length) * 4).astype(np.int32)
            blobs = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length.astype(np.int64)),
                 pa.array(sizes[row]), blobs], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", filled(F.col("text")).alias("text")).mapInArrow(
        lambda batches: _number_by_length(cut(batches)),
        f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary, within bigint")


def pack_histogram(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row for each run of ranks: pieces of ``length`` with ranks from
    ``rank`` on go to the sequences from ``sequence`` on, at ``offset``.
    """
    open_packs: dict[int, list[tuple[int, int]]] = {}
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, fill = 0, counts[length], 1
        while left:
            while fill + length <= sequence_tokens and not open_packs.get(fill):
                fill += 1
            if fill + length > sequence_tokens:
                # New packs take as many pieces of this length as fit, the last one the rest.
                n = min(left, sequence_tokens // length)
                packs = left // n
                runs += [(length, rank + i * packs, sequences, i * length) for i in range(n)]
                open_packs.setdefault(n * length, []).append((sequences, packs))
                sequences, rank, left = sequences + packs, rank + n * packs, left - n * packs
                continue
            first, n = open_packs[fill].pop()
            used = fill
            if n > left:
                open_packs[fill].append((first + left, n - left))
                n = left
            runs.append((length, rank, first, used))
            open_packs.setdefault(used + length, []).append((first, n))
            rank, left = rank + n, left - n
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def _finder(plan: pd.DataFrame) -> Callable[[DataFrame], DataFrame]:
    lengths, ranks = plan["length"].to_numpy(), plan["rank"].to_numpy()
    sequences, offsets = plan["sequence"].to_numpy(), plan["offset"].to_numpy()
    keys = (lengths.astype(np.int64) << 48) + ranks

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank.to_numpy() - ranks[run], "offset": offsets[run]})

    return place


def _number_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``within``: how many pieces of the same length the task has seen before."""
    seen: dict[int, int] = {}
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        each, start, count = np.unique(lengths[order], return_index=True, return_counts=True)
        before = np.array([seen.get(length, 0) for length in each.tolist()], dtype=np.int64)
        within = np.empty(len(lengths), dtype=np.int64)
        within[order] = np.arange(len(lengths)) + np.repeat(before - start, count)
        seen.update(zip(each.tolist(), (before + count).tolist(), strict=True))
        yield batch.append_column("within", pa.array(within))


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to the pieces of :func:`token_pieces`; other columns pass through.

    Every task has numbered its own pieces of each length, so a piece's rank is
    its number plus the pieces of earlier tasks, and pieces are not sorted.  Only the histogram, at most ``sequence_tokens`` rows,
    reaches the driver.
    """
    pieces = saved(pieces.select("length", "within", F.spark_partition_id().alias("part"),
                                 F.struct(*[c for c in pieces.columns if c != "within"]).alias("kept")), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = _finder(pack_histogram(counts, sequence_tokens))
    return (pieces.join(bounded_broadcast(saved(first, "first-ranks")), ["length", "part"])
            .select("kept.*", place("length", F.col("first") + F.col("within")).alias("placed"))
            .select("*", "placed.*").drop("placed"))


def packed(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents packed into sequences: one row per piece with its token ids and its place."""
    return pack_pieces(token_pieces(docs, tokenizer_file))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packed(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
