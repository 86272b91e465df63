"""Toxic spans and document scores from a linear-chain conditional random field.

Document labels become token labels: in a toxic document, the words that occur
mostly in toxic documents are toxic tokens, all others are clean.  The field
learns word and transition weights from them.  Forward-backward gives every
token's probability of being toxic.  Runs of likely toxic tokens are the
offending spans, and a document's score is a logistic function of its expected
number of toxic tokens and its most certain one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import filled, saved, text_slices, words
from dugout.llm.language_id import fold
from dugout.sources.tables import read_table

# Bounds of what is learned from: labelled documents of each class for word
# evidence, those of each class that train the field, and words with a weight.
EVIDENCE_DOCUMENTS = 8000
TRAINING_DOCUMENTS = 600
VOCABULARY_WORDS = 3000
# A toxic word is in this share of the toxic texts at least, this many times as
# often as in clean ones, and too often for chance (log-likelihood ratio).
TOXIC_SHARE = 0.02
TOXIC_ODDS = 10
LEAST_EVIDENCE = 30
ROUNDS = 60
WORD = re.compile(r"[^\W_]+")


class Field(NamedTuple):
    vocabulary: dict[str, int]
    weights: np.ndarray      # of each word, then of all other words: toxic over clean
    transitions: np.ndarray  # 2 x 2, then the first token's row
    scoring: np.ndarray      # intercept, log expected toxic tokens, most certain token


def _carried(steps: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t-1] @ steps[t], each scaled to sum 1, from v[-1] = (1/2, 1/2).

    The chain is cut into lanes that advance together: first each lane's
    product, then the vector that enters each lane, then the vectors within.
    """
    n = len(steps)
    width = int(np.ceil(np.sqrt(n))) or 1
    lanes = -(-n // width) or 1
    padded = np.broadcast_to(np.eye(2), (lanes * width, 2, 2)).copy()
    padded[:n] = steps
    padded = padded.reshape(lanes, width, 2, 2)
    product = np.broadcast_to(np.eye(2), (lanes, 2, 2))
    for i in range(width):
        product = product @ padded[:, i]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    entering, vector = np.empty((lanes, 2)), np.array([0.5, 0.5])
    for lane in range(lanes):
        entering[lane] = vector
        vector = vector @ product[lane]
        vector = vector / vector.sum()
    out = np.empty((lanes, width, 2))
    for i in range(width):
        entering = (entering[:, :, None] * padded[:, i]).sum(axis=1)
        entering = entering / entering.sum(axis=1, keepdims=True)
        out[:, i] = entering
    return out.reshape(-1, 2)[:n]


def _messages(emission: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step matrices, forward and backward vectors over documents laid end to end; ``first`` marks their first tokens."""
    steps = np.exp(np.where(first[:, None, None], transitions[2], transitions[:2]))
    steps[:, :, 1] *= np.exp(np.clip(emission, -30, 30))[:, None]
    forward = _carried(steps)
    backward = np.full((len(steps), 2), 0.5)
    backward[:-1] = _carried(steps[:0:-1].transpose(0, 2, 1))[::-1]
    return steps, forward, backward


def toxic_marginals(emission: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each token's probability of being toxic."""
    if not len(emission):
        return np.empty(0)
    _, forward, backward = _messages(emission, first, transitions)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def _coded(texts: list[str], vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts end to end, and the number of words of each text."""
    other, found = len(vocabulary), [WORD.findall(t) for t in texts]
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    codes = np.fromiter((vocabulary.get(w.lower(), other) for ws in found for w in ws), dtype=np.int64, count=int(sizes.sum()))
    return codes, sizes


def _first_tokens(sizes: np.ndarray) -> np.ndarray:
    first = np.zeros(int(sizes.sum()), dtype=bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return first


def _summary(marginals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each document: 1, log of one plus the expected toxic tokens, the greatest marginal."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    most = np.zeros(len(sizes))
    np.maximum.at(most, owner, marginals)
    return np.stack([np.ones(len(sizes)), np.log1p(np.bincount(owner, marginals, len(sizes))), most], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _of_each_class(labelled: DataFrame) -> DataFrame:
    """The first ``EVIDENCE_DOCUMENTS`` labelled rows of each class, in the order of the hashes of their ids."""
    return reduce(DataFrame.unionAll, [labelled.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(EVIDENCE_DOCUMENTS)
                                       for kind in (1, 0)])


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their labels (doc_id, toxic), as far as a field learns from them.

    They are chosen by id, and only then are the texts of these few looked up,
    so the join of all documents with all labels shuffles no text.
    """
    chosen = F.broadcast(_of_each_class(docs.select("doc_id").join(labels, "doc_id")).select("doc_id").distinct())
    return saved(docs.join(chosen, "doc_id", "left_semi").join(labels.join(chosen, "doc_id", "left_semi"), "doc_id")
                 .withColumn("text", filled(F.col("text"))), "labelled-texts")


def learn_field(labelled: DataFrame) -> Field:
    """Learns from rows of text and toxic (0 or 1), of which a bounded sample is used."""
    chosen = saved(_of_each_class(labelled), "labelled-documents")
    texts = chosen.dropDuplicates(["text"])
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    seen = (texts.select("toxic", F.explode(F.array_distinct(words(F.col("text")))).alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    all_bad, all_good = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    expected = (bad + good) / (all_bad + all_good)
    evidence = 2 * (bad * F.log(bad / (expected * all_bad)) + good * F.log(good / (expected * all_good)))
    toxic = ((F.col("bad") >= TOXIC_SHARE * all_bad) & (bad / all_bad >= TOXIC_ODDS * good / all_good)
             & (evidence >= LEAST_EVIDENCE))
    top = seen.select("word", toxic.alias("toxic"), (F.col("bad") + F.col("good")).alias("n"))
    listed = top.orderBy(F.desc("toxic"), F.desc("n"), "word").limit(VOCABULARY_WORDS).collect()
    vocabulary = {r["word"]: i for i, r in enumerate(listed)}
    offending = np.array([*[r["toxic"] for r in listed], False])

    rows = [r for kind in (0, 1) for r in
            chosen.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS).collect()]
    codes, sizes = _coded([r["text"] for r in rows], vocabulary)
    labels = np.array([r["toxic"] for r in rows], dtype=float)
    truth = offending[codes] & (np.repeat(labels, sizes) > 0)
    first = _first_tokens(sizes)
    weights, transitions = np.full(len(vocabulary) + 1, -2.0), np.zeros((3, 2))  # clean unless learned otherwise
    speed_w, speed_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    before = np.where(first, 2, np.append(0, truth[:-1].astype(int))) if len(truth) else np.empty(0, dtype=int)
    known = np.zeros((3, 2))
    np.add.at(known, (before, truth.astype(int)), 1)
    for _ in range(ROUNDS if len(codes) else 0):
        steps, forward, backward = _messages(weights[codes], first, transitions)
        both = forward * backward
        slope_w = np.bincount(codes, truth - both[:, 1] / both.sum(axis=1), len(weights)) - 0.1 * weights
        entering = np.vstack([[0.5, 0.5], forward[:-1]])
        pairs = entering[:, :, None] * steps * backward[:, None, :]
        pairs = pairs / pairs.sum(axis=(1, 2), keepdims=True)
        expected = np.vstack([pairs[~first].sum(axis=0), pairs[first].sum(axis=(0, 1))])
        slope_t = known - expected - 0.1 * transitions
        speed_w, speed_t = speed_w + slope_w ** 2, speed_t + slope_t ** 2
        weights, transitions = weights + slope_w / np.sqrt(speed_w), transitions + slope_t / np.sqrt(speed_t)

    summary = _summary(toxic_marginals(weights[codes], first, transitions), sizes)
    scoring = np.zeros(3)
    for _ in range(30 if len(rows) else 0):
        p = _logistic(summary @ scoring)
        curve = (summary * (p * (1 - p))[:, None]).T @ summary + 0.1 * np.eye(3)
        scoring = scoring + np.linalg.solve(curve, summary.T @ (labels - p) - 0.1 * scoring)
    return Field(vocabulary, weights, transitions, scoring)


def tag_toxic_spans(docs: DataFrame, field: Field) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, and spans (start, end) of toxic words.

    Offsets count code points, the end exclusive.  Null, empty and wordless
    texts have no spans and the score of a text without toxic words.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            codes, sizes = _coded(texts, field.vocabulary)
            marginals = toxic_marginals(field.weights[codes], _first_tokens(sizes), field.transitions)
            scores = _logistic(_summary(marginals, sizes) @ field.scoring)
            spans, ends = [[] for _ in texts], np.cumsum(sizes)
            likely = np.flatnonzero(marginals >= 0.5)
            owners = np.searchsorted(ends, likely, side="right")
            for owner in np.unique(owners).tolist():
                places = [m.span() for m in WORD.finditer(texts[owner])]
                last = None
                for token in (likely[owners == owner] - (ends[owner] - sizes[owner])).tolist():
                    if token - 1 == last:
                        spans[owner][-1]["end"] = places[token][1]
                    else:
                        spans[owner].append(dict(zip(("start", "end"), places[token], strict=True)))
                    last = token
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(spans, spans_type)],
                                             names=["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", filled(F.col("text")).alias("text")).mapInArrow(
        tag, f"doc_id {kind}, score double, spans array<struct<start: bigint, end: bigint>>")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and spans of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where((fold(5) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    field = learn_field(labelled_documents(docs, labels))
    return tag_toxic_spans(docs, field).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
