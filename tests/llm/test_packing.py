"""Packing: the plan over the histogram, and an exact round trip of all token ids."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.llm.packing import END_ID, VOCABULARY, pack_histogram, pack_pieces, token_pieces
from tests.llm.rows import SCHEMA, documents, prose


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 50), max_size=20))
def test_plan_fills_sequences_without_gaps(counts):
    plan, fill = pack_histogram(counts, 32), defaultdict(list)
    for length, runs in plan.groupby("length"):
        ends = [*runs["rank"].tolist()[1:], counts[length]]
        assert runs["rank"].iloc[0] == 0
        for r, end in zip(runs.itertuples(), ends, strict=True):
            for i in range(end - r.rank):
                fill[r.sequence + i].append((r.offset, length))
    for pieces in fill.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 32
    assert sum(map(len, fill.values())) == sum(counts.values())
    # At most one sequence of those that hold only short pieces is half empty.
    short = [p for p in fill.values() if max(length for _, length in p) <= 16]
    assert sum(sum(length for _, length in p) <= 16 for p in short) <= 1


def test_equal_lengths_share_sequences():
    plan = pack_histogram({100: 1000})
    # Forty runs, one for each place, over the same 25 sequences.
    assert set(plan["sequence"]) == {0} and plan["rank"].tolist() == list(range(0, 1000, 25)) and plan["offset"].max() == 3900


def test_all_ids_come_back_from_the_sequences(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = ["It's 3.14, a.b.c. d, e.. f., ¶ x¶y, • x•y ~. <|endoftext|> A", "İstanbul ÉCOLE. Σας.\n\nnew\tline \x1c x, Ǆ.", None, "",
             "A <|STARTOFTEXT|>. ok. " * 900, prose(1, 9000), "don't. WE'LL, 'S, 's. ₂. ½, "]
    pieces = token_pieces(documents(spark, texts), path)
    found = pack_pieces(pieces).orderBy("sequence_id", "offset").collect()
    ids, ends = defaultdict(dict), defaultdict(int)
    for r in found:
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, dtype="<u4").tolist()
    assert max(ends.values()) <= 4096
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        whole = [x for start in sorted(ids[i]) for x in ids[i][start]]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
    assert pack_pieces(token_pieces(spark.createDataFrame([], SCHEMA), path)).count() == 0
