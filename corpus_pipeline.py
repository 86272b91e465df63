"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder with the tables) and returns a DataFrame.
``run`` writes every stage's result and reads it again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import saved
from dugout.llm.decontamination import drop_contaminated
from dugout.llm.exact_dedup import drop_exact_copies
from dugout.llm.language_id import identify_language, language_prototypes
from dugout.llm.near_dedup import drop_near_duplicates
from dugout.llm.packing import VOCABULARY, packed
from dugout.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language: those without a letter or unlike every language learned."""
    found = identify_language(docs.select(F.struct("*").alias("doc"), "text"), language_prototypes(docs), ["doc"])
    return found.where("known").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
