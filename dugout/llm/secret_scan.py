"""Finds credentials in documents with a trigram index in front of the patterns.

Each rule's pattern is turned into a Boolean query: alternatives of trigrams
that every match must hold.  The index lists, for each trigram that some query
needs, the documents that hold it.  Intersecting these postings gives the
candidates of a rule, and only they are searched with its pattern.  A rule
without a mandatory trigram is searched in every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import filled, saved, text_slices
from dugout.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret; ``group`` of a match needs at least ``least`` characters."""
    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = 0


BASE_RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, re.IGNORECASE | re.ASCII),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
]
FURTHER_RULES = [
    Rule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH |DSA )?PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
]


def _literals(parsed) -> list[list[str]]:
    """Runs of mandatory text in a parsed pattern, as alternatives: one of the lists holds in full for every match."""
    options = [[""]]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            parts = [[chr(value).lower()]]
        elif name == "SUBPATTERN":
            parts = _literals(value[3])
        elif name == "BRANCH":
            parts = [option for branch in value[1] for option in _literals(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = [[""], *_literals(value[2])]
        else:
            parts = [["", ""]]
        options = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(options, parts)]
    return options


def trigram_query(rule: Rule) -> list[list[str]] | None:
    """Alternatives of lower-case trigrams, each list to be held in full; None if a match may hold none."""
    from re import _parser
    queries = []
    for runs in _literals(_parser.parse(rule.pattern, rule.flags)):
        trigrams = sorted({run[i:i + 3] for run in runs for i in range(len(run) - 2)})
        if not trigrams:
            return None
        if trigrams not in queries:
            queries.append(trigrams)
    return queries


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Documents that may match the indexed rules: id, kinds."""
    queries = [(rule.kind, n, q) for rule in rules for n, q in enumerate(trigram_query(rule) or [])]
    needed = sorted({t for _, _, q in queries for t in q})
    # The outer lambda binds the lower-case text, so it is made once for all trigrams.
    held = F.flatten(F.transform(F.array(F.lower(F.col("text"))), lambda text: F.filter(
        F.array(*map(F.lit, needed)).cast("array<string>"), lambda t: F.contains(text, t))))
    postings = docs.select(F.col("doc_id").alias("id"), F.explode(held).alias("trigram")).distinct()
    terms = docs.sparkSession.createDataFrame(
        [(kind, n, len(q), t) for kind, n, q in queries for t in q], "kind string, n int, terms int, trigram string")
    return (postings.join(F.broadcast(terms), "trigram").groupBy("id", "kind", "n", "terms").count()
            .where("count = terms").groupBy("id").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id and spans of every row: an array of (start, kind, end), in code points, end exclusive.

    Spans are ordered by start, then by the order of the rules.  Matches of one
    rule are leftmost and do not overlap; too short ones are dropped.  Null
    text is empty.  Rows that share an id are searched for the rules of all.
    """
    found = saved(candidates(docs, rules), "secret-candidates")
    unindexed = {r.kind for r in rules if trigram_query(r) is None}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(n, r, re.compile(r.pattern, r.flags)) for n, r in enumerate(rules)]
        for batch in text_slices(batches):
            rows = []
            for text, kinds in zip(batch.column("text").to_pylist(), batch.column("kinds").to_pylist(), strict=True):
                wanted = unindexed.union(kinds or ())
                spans = sorted((m.start(), n, m.end()) for n, r, p in patterns if r.kind in wanted
                               for m in p.finditer(text) if len(m[r.group]) >= r.least)
                rows.append([{"start": a, "kind": rules[n].kind, "end": b} for a, n, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, spans_type)], names=["doc_id", "spans"])

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    rows = docs.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", filled(F.col("text")).alias("text"), "kinds").mapInArrow(
        search, f"doc_id {kind}, spans array<struct<start: bigint, kind: string, end: bigint>>")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts, spans, and a digest of the base rules' spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    base = [r.kind for r in BASE_RULES]
    counts = [F.size(_of_kinds([k])).cast("bigint").alias(f"n_{k}") for k in base]
    return find_secrets(docs, BASE_RULES + FURTHER_RULES).select(
        "doc_id", *counts, F.sha2(_joined(_of_kinds(base)).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
