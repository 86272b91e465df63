"""Exact copies, near duplicates and repeated passages against brute force on built rows."""

from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm import repeated_passages
from dugout.llm.common import numbered
from dugout.llm.exact_dedup import drop_exact_copies
from dugout.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from dugout.llm.repeated_passages import PASSAGE_BYTES, remove_repeats
from tests.llm.rows import SCHEMA, documents, prose


def edited(text, *places):
    words = text.split()
    for i in places:
        words[i] = "changed"
    return " ".join(words)


def test_exact_copies_keep_the_greatest_id_and_all_columns(spark):
    long = prose(1, 3000)
    docs = documents(spark, [long, "a", None, "", long, long + "x", "a ", "a", prose(2)])
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]


def test_identical_rows_and_null_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "same", None, 1)] * 3 + [(None, "same", "y", 2), (None, "own", None, 3)], SCHEMA)
    assert sorted(map(str, (r.doc_id for r in drop_exact_copies(docs).collect()))) == ["1", "None"]


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_duplicates])
def test_empty_table_stays_empty(spark, drop):
    assert drop(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_form_classes_through_chains(spark):
    base = prose(3, 120)
    texts = [base, edited(base, 10), edited(base, 10, 60), edited(base, *range(0, 120, 6)), prose(4, 120), "two words",
             "Two, words!", "", None, "...", base.upper()]
    rows = numbered(documents(spark, texts))
    found = near_duplicate_classes(rows).join(rows.select("row_id", "doc.doc_id"), "row_id").collect()
    classes = {}
    for r in found:
        classes.setdefault(r.class_id, set()).add(r.doc_id)
    assert sorted(map(sorted, classes.values())) == [[0, 1, 2, 10], [3], [4], [5, 6], [7, 8, 9]]


def test_a_large_group_of_different_copies_is_one_class(spark):
    base = prose(5, 150)
    texts = [base, *[edited(base, i % 150, (7 * i + 3) % 150) for i in range(300)]]
    assert drop_near_duplicates(documents(spark, texts)).count() == 1


def test_classes_equal_brute_force_with_outsiders_in_a_large_band(spark):
    base = prose(20, 100)
    # Many copies of one text, and some that differ from it enough to be a class of their own.
    texts = [edited(base, i % 100) for i in range(60)] + [edited(base, *range(0, 96, 8), i) for i in range(3)] + [prose(21 + i) for i in range(5)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if len(a & b) >= 0.8 * len(a | b):
                    least[i] = min(least[i], least[j])
    rows = numbered(documents(spark, texts))
    classes = {}
    for r in near_duplicate_classes(rows).join(rows.select("row_id", "doc.doc_id"), "row_id").collect():
        classes.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted(map(sorted, classes.values())) == sorted([i for i, x in enumerate(least) if x == c] for c in set(least))
    assert {r.doc_id for r in drop_near_duplicates(documents(spark, texts)).collect()} == {max(c) for c in classes.values()}


def check_repeats(spark, texts):
    rows = numbered(documents(spark, texts))
    got = {r.doc_id: r for r in remove_repeats(rows).join(rows.select("row_id", "doc.doc_id"), "row_id").collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + PASSAGE_BYTES] for d in data for i in range(len(d) - PASSAGE_BYTES + 1))
    for i, d in enumerate(data):
        gone = {k for j in range(len(d) - PASSAGE_BYTES + 1) if seen[d[j:j + PASSAGE_BYTES]] > 1
                for k in range(j, j + PASSAGE_BYTES)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), len(gone))
        assert got[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_repeated_passages_match_brute_force(spark):
    passage, other = prose(6, 50), prose(7, 40)
    texts = [f"é{prose(8)} {passage} end", f"{passage}{prose(9)}", f"{other} {other} {other}", passage[:PASSAGE_BYTES - 1],
             "ab" * 300, None, "", prose(10), prose(11) + passage[5:5 + PASSAGE_BYTES], prose(10)]
    check_repeats(spark, texts)


def test_no_task_holds_all_passages_of_a_frequent_line(spark, monkeypatch):
    judge, most = repeated_passages._judge_runs, 20

    def judge_few(batches):
        held = Counter()
        for batch in batches:
            held.update(batch.column("anchor").to_pylist())
            assert max(held.values()) <= most
            yield from judge([batch])

    monkeypatch.setattr(repeated_passages, "RUNS_A_TASK", most)
    monkeypatch.setattr(repeated_passages, "_judge_runs", judge_few)
    line, longer = prose(12, 27)[:150], prose(13, 60)[:205]
    check_repeats(spark, [f"{prose(100 + i, 40)} {line if i % 2 else longer} {prose(300 + i % 70, 40)}" for i in range(120)])


def judged_and_expected(texts):
    data, sizes = repeated_passages._bytes_of(pa.array(texts))
    runs = repeated_passages.anchored_runs(data, sizes)
    passages = [texts[t].encode()[i:i + n + PASSAGE_BYTES - 1] for t, i, n in zip(runs["text"], runs["start"], runs["windows"])]
    owner, offset = repeated_passages.repeated_windows(passages, runs["lead"].tolist())
    seen = Counter(p[i:i + PASSAGE_BYTES] for p in passages for i in range(len(p) - PASSAGE_BYTES + 1))
    expected = {(k, i) for k, p in enumerate(passages) for i in range(len(p) - PASSAGE_BYTES + 1) if seen[p[i:i + PASSAGE_BYTES]] > 1}
    return set(zip(owner.tolist(), offset.tolist(), strict=True)), expected


@pytest.mark.parametrize("weak", [False, True])
def test_bytes_decide_where_hashes_of_different_passages_are_equal(monkeypatch, weak):
    passage = prose(40, 60)
    texts = [prose(41) + passage + prose(42), passage + "x" + prose(43), prose(44) + passage[30:290], "ab" * 200, "ab" * 150 + "c"]
    if weak:
        monkeypatch.setattr(repeated_passages, "BYTE_VALUES", np.arange(256, dtype=np.uint64) // 16 + 1)
    found, expected = judged_and_expected(texts)
    assert found == expected and len(found) > 100


def test_suffixes_are_sorted_and_know_their_common_length():
    data = np.frombuffer(("abracadabra " * 9 + prose(45, 40) + "\0\0").encode(), dtype=np.uint8)
    start = np.arange(len(data))
    size = np.minimum(len(data) - start, PASSAGE_BYTES)
    order, common = repeated_passages.sorted_suffixes(data, start, size)
    texts = [data[i:i + PASSAGE_BYTES].tobytes() for i in order]
    assert texts == sorted(texts)
    assert common.tolist() == [len(commonprefix([a, b])) for a, b in zip(texts, texts[1:])]


def test_texts_longer_than_a_slice_are_searched_in_parts(spark, monkeypatch):
    passage = prose(46, 50)
    found = []
    for size in (repeated_passages.SLICE_BYTES, 1000):
        monkeypatch.setattr(repeated_passages, "SLICE_BYTES", size)
        batch = pa.RecordBatch.from_pydict({"row_id": [7], "text": [prose(47, 700) + passage + prose(48, 300)]})
        windows = {}
        for runs in repeated_passages._find_runs([batch]):
            for r in runs.to_pylist():
                windows |= {r["start"] + i: (r["anchor"], r["lead"] - i) for i in range(r["windows"])}
        found.append(windows)
    assert found[0] == found[1]
