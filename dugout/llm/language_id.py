"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds the
letter vectors by multiplication, each permuted (rotated) by its place, and a
text's vector bundles its trigram vectors by addition.  A language's prototype
bundles the texts known to be in it.  A text gets the language whose prototype
has the greatest cosine with the text's vector.  The direction that all
prototypes share says nothing about the language, so it is removed first.
Whether a text is in any of the languages shows in the cosine with that
direction left in.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import filled, text_slices
from dugout.sources.tables import read_table

DIMENSIONS = 1024
SYMBOLS = 64
UNKNOWN = "und"
TEXTS_AT_ONCE = 256
TRIGRAMS_AT_ONCE = 4096
SLICE_BYTES = 1 << 20
# Of labelled texts of 128 characters or more, 99 % have a cosine above 0.37 with their nearest
# prototype; with their own language left out, 95 % stay below 0.34.  Shorter texts have smaller ones.
LEAST_LIKENESS = 0.35
FULL_LENGTH = 128


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """A symbol for every code point: 0 for all but letters, a to z apart, others shared out."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    letters = np.array([c for c in range(sys.maxunicode + 1) if chr(c).isalpha()])
    table[letters] = 27 + letters % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (SYMBOLS, DIMENSIONS))


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    letters = letter_vectors()
    first, second, third = trigrams // SYMBOLS ** 2, trigrams // SYMBOLS % SYMBOLS, trigrams % SYMBOLS
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A bundled vector for each text, and whether the text has a letter."""
    joined = np.frombuffer(" ".join(f" {t.lower()} " for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = letter_symbols()[joined].astype(np.int32)
    sizes = np.array([len(t.lower()) + 3 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(symbols)]
    keep = np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))
    symbols, owner = symbols[keep], owner[keep]
    trigrams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    inside = (owner[:-2] == owner[2:]) & (symbols[1:-1] > 0)
    trigrams, owner = trigrams[inside], owner[:-2][inside]
    seen = np.flatnonzero(np.bincount(trigrams, minlength=1))
    place = np.zeros(SYMBOLS ** 3, dtype=np.int64)
    place[seen] = np.arange(len(seen))
    vectors, place = np.zeros((len(texts), DIMENSIONS), dtype=np.float32), place[trigrams]
    # Sums of whole numbers are exact, so working in blocks bounds the memory and changes no result.
    for first in range(0, len(seen), TRIGRAMS_AT_ONCE):
        block = seen[first:first + TRIGRAMS_AT_ONCE]
        here = (place >= first) & (place < first + len(block))
        counts = np.bincount(owner[here] * len(block) + place[here] - first, minlength=len(texts) * len(block))
        vectors += counts.reshape(len(texts), len(block)).astype(np.float32) @ trigram_vectors(block)
    return vectors, np.bincount(owner, minlength=len(texts)) > 0


def _groups(texts: list[str]) -> Iterator[slice]:
    return (slice(i, i + TEXTS_AT_ONCE) for i in range(0, len(texts), TEXTS_AT_ONCE))


def language_prototypes(known: DataFrame) -> dict[str, np.ndarray]:
    """A prototype vector for every non-null ``lang`` of the given texts.

    Each task bundles its own texts, so one short vector per task and language
    is shuffled, and one per language reaches the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
            for part in _groups(texts):
                vectors, _ = text_vectors(texts[part])
                for lang in np.unique(langs[part]):
                    sums[str(lang)] = sums.get(str(lang), 0) + vectors[langs[part] == lang].sum(axis=0, dtype=np.float64)
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "i": list(range(DIMENSIONS)), "x": vector})

    sums = (known.where("lang is not null").select("lang", filled(F.col("text")).alias("text"))
            .mapInArrow(bundle, "lang string, i bigint, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("x")).collect())
    return {r["lang"]: np.array([x["x"] for x in r["x"]]) for r in sums}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], columns: list[Column | str]) -> DataFrame:
    """``columns`` of ``docs`` with lang_pred, score and known.

    ``score`` is the cosine with the language's prototype from 0 to 1, and
    ``known`` tells whether the text is like any language learned at all.

    Null texts, texts without a letter and, when nothing was learned, all
    texts are ``und`` with score 0.  Equal scores go to the first language by name.
    """
    langs = sorted(prototypes)
    profile = np.array([prototypes[x] / (np.linalg.norm(prototypes[x]) or 1) for x in langs]).reshape(len(langs), DIMENSIONS)
    shared = profile.mean(axis=0) if len(langs) > 1 else np.zeros(DIMENSIONS)
    shared_unit = shared / (np.linalg.norm(shared) or 1)
    whole = profile.astype(np.float32)
    profile = profile - shared
    profile = (profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    names = np.array([*langs, UNKNOWN], dtype=object)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            texts, preds, scores, known = batch.column("text").to_pylist(), [], [], []
            for part in _groups(texts):
                vectors, lettered = text_vectors(texts[part])
                likeness = (vectors @ whole.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).max(axis=1, initial=0)
                length = np.fromiter(map(len, texts[part]), dtype=np.int64)
                known.append(lettered & (likeness > LEAST_LIKENESS * np.minimum(length / FULL_LENGTH, 1)))
                vectors = vectors - np.outer(vectors @ shared_unit, shared_unit)
                cosines = vectors @ profile.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                best = cosines.argmax(axis=1) if langs else np.zeros(len(vectors), dtype=int)
                top = np.clip(cosines.max(axis=1), 0, 1) if langs else np.zeros(len(vectors))
                preds.append(np.where(lettered, best, len(langs)))
                scores.append(np.where(lettered, top, 0.0))
            kept = [batch.column(c) for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names[np.concatenate(preds)], pa.string()), pa.array(np.concatenate(scores), pa.float64()),
                 pa.array(np.concatenate(known))],
                names=[*[c for c in batch.schema.names if c != "text"], "lang_pred", "score", "known"])

    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double").add("known", "boolean")
    return docs.select(*columns, filled(F.col("text")).alias("text")).mapInArrow(compare, schema)


def fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them and held against the rest."""
    docs = read_table(spark, sf_dir, "documents")
    prototypes = language_prototypes(docs.where(fold(4) != 2))
    return identify_language(docs, prototypes, ["doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out")]).drop("known")
