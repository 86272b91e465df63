"""Near-duplicate embeddings against all pairs, on built vectors."""

import random
from math import sqrt

import pytest

from dugout.llm import embedding_dedup
from dugout.llm.common import numbered
from dugout.llm.embedding_dedup import near_duplicate_embeddings, near_duplicate_vectors

SCHEMA = "vec_id bigint, tile string, embedding array<float>, label int, copies string"


def brute_force(rows):
    """vec_id -> (links, least vec_id of the class)."""
    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / sqrt(sum(x * x for x in a)) / sqrt(sum(x * x for x in b))

    fine = [(i, v, label) for i, v, label in rows if label is not None and v and None not in v
            and all(abs(x) < float("inf") for x in v) and any(v)]
    links = {i: set() for i, *_ in rows}
    for n, (i, v, label) in enumerate(fine):
        for j, w, other in fine[:n]:
            if label == other and cosine(v, w) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    found = {}
    for i in sorted(links):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        found[i] = (len(links[i]), min(reached))
    return found


@pytest.mark.parametrize("tile_numbers", [1 << 20, 400])
def test_links_and_classes_equal_all_pairs(spark, monkeypatch, tile_numbers):
    monkeypatch.setattr(embedding_dedup, "TILE_NUMBERS", tile_numbers)
    draw = random.Random(5)
    single = lambda v: [float(f"{x:.2f}") for x in v]
    bases = [[draw.gauss(0, 1) for _ in range(10)] for _ in range(12)]
    rows = []
    for i in range(160):
        near = [x + draw.gauss(0, 0.22) for x in bases[i % 12]]
        rows.append((i, single(near), i % 12 % 3 or None if i % 50 == 0 else i % 12 % 3))
    rows += [(200 + i, list(rows[3][1]), rows[3][2]) for i in range(30)]
    rows += [(300, [2 * x for x in rows[3][1]], rows[3][2]), (301, [0.0] * 10, 1), (302, [0.0] * 10, 1), (303, None, 1),
             (304, [None] * 10, 1), (305, [float("nan")] * 10, 1), (306, [float("inf")] * 10, 1), (307, [1e-30] * 10, 1), (308, [1e30] * 10, 1)]
    stored = numbered(spark.createDataFrame([(i, "x", v, label, "y") for i, v, label in rows], SCHEMA).repartition(4))
    exact = [tuple(r) for r in stored.select("doc.vec_id", "doc.embedding", "doc.label").collect()]
    ids = {r.row_id: r.vec_id for r in stored.select("row_id", "doc.vec_id").collect()}
    result = near_duplicate_vectors(stored).collect()
    classes = {}
    for r in result:
        classes.setdefault(r.class_id, []).append(ids[r.row_id])
    assert {ids[r.row_id]: (r.n_links, min(classes[r.class_id])) for r in result} == brute_force(exact)


def test_no_vectors(spark):
    assert near_duplicate_vectors(numbered(spark.createDataFrame([], SCHEMA))).count() == 0


def test_registered_columns_on_stored_vectors(spark, data_dir):
    root = str(data_dir / "odd")
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    wanted = sorted((i, links, least, i == least) for i, (links, least) in brute_force(rows).items())
    assert sorted(map(tuple, near_duplicate_embeddings(spark, root).collect())) == wanted
