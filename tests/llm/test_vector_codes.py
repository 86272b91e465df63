"""Vector codes and codebooks against plain integer arithmetic on built vectors."""

import hashlib
import random
from collections import Counter

import pytest

from dugout.llm.vector_codes import ENTRIES, PARTS, ROUNDS, SCALE, compress, vector_codes

SCHEMA = "label int, embedding array<float>, vec_id bigint, code string, parts int"


def plain_codes(vectors):
    """vec_id -> (code, error) and the codebooks, measuring every distance."""
    width = len(next(iter(vectors.values()))) // PARTS
    parts = {i: [[int(SCALE * x // 1) for x in v[p * width:(p + 1) * width]] for p in range(PARTS)] for i, v in vectors.items()}
    books = [[parts[i][p] for i in sorted(parts)[:ENTRIES]] for p in range(PARTS)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(ROUNDS):
        for p, book in enumerate(books):
            groups = {}
            for own in parts.values():
                groups.setdefault(nearest(own[p], book)[1], []).append(own[p])
            for e, members in groups.items():
                book[e] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [nearest(own[p], books[p]) for p in range(PARTS)] for i, own in parts.items()}
    return {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize(("count", "width", "values"), [(700, 4, None), (40, 1, None), (300, 2, [-0.5, 0.0, 0.25, 0.26])])
def test_codes_equal_plain_arithmetic(spark, count, width, values):
    draw = random.Random(count)
    one = (lambda: draw.choice(values)) if values else (lambda: draw.gauss(0, 0.15))
    vectors = {i: [float(f"{one():.3f}") for _ in range(PARTS * width)] for i in range(count)}
    vectors[count] = vectors[0]
    bad = [None, [None] * PARTS * width, [float("nan")] * PARTS * width, [float("inf")] + [0.0] * (PARTS * width - 1)]
    rows = [(i % 3 or None, v, i, "x", 1) for i, v in vectors.items()] + [(1, v, -i - 1, "x", 1) for i, v in enumerate(bad)]
    stored = spark.createDataFrame(rows, SCHEMA).repartition(5)
    exact = {r.vec_id: list(r.embedding) for r in stored.where("vec_id >= 0").collect()}
    codes, books = compress(stored)
    wanted, plain = plain_codes(exact)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == wanted
    assert books.astype(int).tolist() == plain


def test_no_usable_vectors(spark):
    codes, books = compress(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_registered_columns_on_stored_vectors(spark, data_dir):
    root = str(data_dir / "odd")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    fine = {r.vec_id: list(r.embedding) for r in rows if r.embedding and None not in r.embedding}
    codes, books = plain_codes(fine)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = Counter()
    for r in rows:
        errors[r.label] += codes[r.vec_id][1] if r.vec_id in codes else 0
    wanted = sorted((r.vec_id, codes[r.vec_id][0].hex(), codes[r.vec_id][1], errors[r.label], digest) for r in rows if r.vec_id in codes)
    assert sorted(map(tuple, vector_codes(spark, root).collect())) == wanted
