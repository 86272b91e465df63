"""Language, toxicity, benchmark leaks, URL lists, secrets and personal data on built rows."""

import re
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from dugout.llm import pii, toxicity
from dugout.llm.common import numbered
from dugout.llm.decontamination import benchmark_matches, drop_contaminated
from dugout.llm.language_id import identify_language, language_prototypes
from dugout.llm.pii import replace_personal_data
from dugout.llm.secret_scan import BASE_RULES, FURTHER_RULES, find_secrets, trigram_query
from dugout.llm.toxicity import learn_field, tag_toxic_spans, toxic_marginals
from dugout.llm.url_filter import judge_captures
from tests.llm.rows import SCHEMA, documents, prose


def test_languages_are_told_apart_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    prototypes = language_prototypes(docs.where("doc_id % 4 > 0"))
    found = identify_language(docs.where("doc_id % 4 = 0"), prototypes, ["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97


def test_texts_in_no_learned_language_are_dropped(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    found = identify_language(docs.where("doc_id % 4 = 0"), language_prototypes(docs.where("doc_id % 4 > 0")), ["doc_id"]).collect()
    assert sum(r.known for r in found) / len(found) > 0.98
    unlearned = docs.selectExpr("doc_id", "text", "if(lang = 'de', null, lang) lang", "source", "lang = 'de' and length(text) >= 128 german")
    kept = corpus_pipeline.keep_known_languages(spark, unlearned, "")
    assert kept.where("german").count() < 0.05 * unlearned.where("german").count()


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [None, "", "12 $ 3", "abc"])
    known = identify_language(docs, {"en": np.ones(1024)}, ["doc_id"]).collect()
    assert [r.lang_pred for r in known] == ["und"] * 3 + ["en"]
    assert [r.lang_pred for r in identify_language(docs, {}, ["doc_id"]).collect()] == ["und"] * 4


def test_marginals_match_the_sum_over_all_taggings():
    emission, first = np.array([0.4, -1.0, 2.0, 0.3, -0.2]), np.array([True, False, False, True, False])
    weights = np.array([[0.5, -0.5], [-0.3, 0.9], [0.2, -0.1]])
    total, toxic = 0.0, np.zeros(5)
    for code in range(32):
        tags = [code >> i & 1 for i in range(5)]
        score = np.exp(sum(emission[i] * t + weights[2 if first[i] else tags[i - 1], t] for i, t in enumerate(tags)))
        total, toxic = total + score, toxic + score * np.array(tags)
    np.testing.assert_allclose(toxic_marginals(emission, first, weights), toxic / total)


def test_only_the_texts_that_are_learned_from_meet_their_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EVIDENCE_DOCUMENTS", 5)
    docs = documents(spark, [f"text {i}" for i in range(100)]).select("doc_id", "text")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20, 120)], "doc_id bigint, toxic int")
    found = toxicity.labelled_documents(docs, labels)
    joined = docs.join(labels, "doc_id")
    expected = [r for kind in (0, 1) for r in joined.where(joined.toxic == kind).orderBy(F.xxhash64("doc_id")).limit(5).collect()]
    assert sorted(found.select("doc_id", "text", "toxic").collect()) == sorted(expected)


def test_toxic_words_are_learned_and_located(spark):
    # Made-up labelled texts: "vile" marks the toxic ones.
    rows = [(i, prose(i, 30) + (" vile " if i % 2 else " mild ") + prose(1000 + i, 5), i % 2) for i in range(120)]
    field = learn_field(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    texts = ["é so Vile vile, he said", "all is mild", "", None]
    found = tag_toxic_spans(documents(spark, texts), field).orderBy("doc_id").collect()
    assert [texts[0][s.start:s.end] for s in found[0].spans] == ["Vile vile"]
    assert found[0].score > 0.5 and all(r.score < 0.5 and not r.spans for r in found[1:])


def test_nothing_labelled_gives_no_toxic_text(spark):
    field = learn_field(spark.createDataFrame([], "doc_id bigint, text string, toxic int"))
    assert [r.spans for r in tag_toxic_spans(documents(spark, ["a b", None]), field).collect()] == [[], []]


def test_short_items_are_found_in_long_documents(spark):
    item, words = prose(1, 20), prose(1, 20).split()
    changed = " ".join(["other", *words[1:]])
    half = " ".join(words[:10])
    docs = documents(spark, [prose(2, 5000) + " " + item + " " + prose(3, 5000), changed.upper(), half, None, "", prose(4)])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(9, 30)), (1, item)], "item_id bigint, text string")
    rows = numbered(docs)
    matches = benchmark_matches(rows, benchmark).join(rows.select("row_id", "doc.doc_id"), "row_id")
    found = {(r.doc_id, r.item_id): r.containment for r in matches.collect()}
    assert found == {(0, 1): 1.0, (1, 1): 15 / 16}
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5]
    assert benchmark_matches(rows, benchmark.limit(0)).count() == 0


def test_items_and_documents_need_no_ids_of_their_own(spark):
    items = [prose(i, 20) for i in range(1, 4)]
    docs = spark.createDataFrame([(None, f"a {items[0]} b", 1), (None, prose(8), 2), (5, f"{items[1]} c", 3), (5, f"{items[2]} d", 4)],
                                 "doc_id bigint, text string, id int")
    benchmark = spark.createDataFrame([(None, items[0]), (7, items[1]), (7, items[2])], "item_id bigint, text string")
    assert sorted(r.item_id or 0 for r in benchmark_matches(numbered(docs), benchmark).collect()) == [0, 7, 7]
    assert [r.id for r in drop_contaminated(docs, benchmark).collect()] == [2]


def test_url_lists_hold_from_their_date(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = spark.createDataFrame(
        [("adult", "Bad.example", True, day(5)), ("adult", "bad.example", False, day(10)), ("adult", "bad.example", True, day(20)),
         ("malware", "www.bad.example", True, day(8)), ("malware", None, True, day(1))],
        "list_name string, domain string, listed boolean, dated timestamp")
    url = "http://u@WWW.bad.example:80/x"
    seen = [(1, url, day(4)), (2, url, day(5)), (3, url, day(9)), (4, url, day(10)), (5, url, day(21)), (6, "http://notbad.example", day(9)),
            (7, None, day(9)), (8, url, None), (9, "no url", day(9)), (9, "no url", day(9))]
    got = judge_captures(spark.createDataFrame(seen, "page_id int, url string, fetched_at timestamp"), entries)
    assert {r.page_id: r.lists for r in got.collect()} == {
        1: [], 2: ["adult"], 3: ["adult", "malware"], 4: ["malware"], 5: ["adult", "malware"], 6: [], 7: [], 8: [], 9: []}


def test_secrets_are_found_with_the_index_as_without(spark):
    # All credentials here are made up for the test.
    texts = ["é API_KEY = 'abcdefgh12' and passwd: short", "AKIA" + "Z9" * 8, "0a" * 16 + "g" + "0a" * 15, "xoxb-123456789012-abcdef",
             "-----BEGIN RSA PRIVATE KEY-----", None, "", 'my "secret": "token=1234567890"', "apikey=AAAAAAAA secret=BBBBBBBBB"]
    rules = BASE_RULES + FURTHER_RULES
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in find_secrets(documents(spark, texts), rules).collect()}
    for i, text in enumerate(texts):
        plain = sorted((m.start(), n, m.end()) for n, r in enumerate(rules) for m in re.finditer(r.pattern, text or "", r.flags)
                       if len(m[r.group]) >= r.least)
        assert got[i] == [(a, rules[n].kind, b) for a, n, b in plain]
    assert sum(map(len, got.values())) >= 8
    assert trigram_query(BASE_RULES[2]) is None and trigram_query(BASE_RULES[1]) == [["aki", "kia"]]


def test_surrogates_keep_type_and_stay_apart(spark):
    # All personal data here is made up for the test.
    texts = ["Write to Frau Anna Weber, anna@mail.example.org or +1 (469) 555-0100.", "From anna@mail.example.org at 10.0.0.1", None, "",
             *[f"card {4000000000000000 + i}" for i in range(200)]]
    got = {r.doc_id: r for r in replace_personal_data(documents(spark, texts), "key").collect()}
    assert re.fullmatch(r"Write to Frau \w+ [A-Z][a-z]{4}, (\S+@\S+) or \+1 \(\d{3}\) \d{3}-\d{4}\.", got[0].text)
    mail = re.search(r"\S+@\S+", got[0].text)[0]
    assert mail != "anna@mail.example.org" and got[1].text.startswith(f"From {mail} at ") and "10.0.0.1" not in got[1].text
    assert (got[2].text, got[3].text, got[2].n_entities) == (None, "", 0)
    cards = [got[i].text for i in range(4, 204)]
    assert len(set(cards)) == 200 and not set(cards) & set(texts) and all(re.fullmatch(r"card 4\d{15}", c) for c in cards)
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_forms_are_found_wherever_they_begin(spark, data_dir):
    # All personal data here is made up for the test; most mentions begin right where another ends.
    texts = ["469 555 0100ümit@mail.example.org", "Frau Weber.x@mail.example.org", "a@b.example.org@c.example.org", "(a@b@c.example.org)", "xFrau Weber, Frau Weber",
             "10.0.0.1+4930123456789", "x+4930123456789 +4930123456789", "(469) 555-0100,078-05-1120", "DE89 3704 0044 0532 0130 00é@mail.example.org",
             "é4000 0000 0000 0002", "王" * 500 + "@mail.example.org", "\U0001d4d0@mail.example.org \U0001d4d0b", "@", "", None]
    plain = "|".join([pii.EMAIL, pii.IBAN, pii.ADDRESS, pii.SOCIAL, pii.CARD, pii.PHONE, pii.INTERNATIONAL, pii.NAME])
    docs = documents(spark, texts).select("text").unionAll(spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("text"))
    found = docs.select(pii.found_entities(F.col("text")).alias("found"), F.regexp_extract_all("text", F.lit(plain), F.lit(0)).alias("wanted"),
                        F.split("text", pii.PATTERN, -1).alias("between"), F.split("text", plain, -1).alias("rest")).collect()
    assert [len(r.found) for r in found[:4]] == [2, 2, 1, 1]
    assert all(r.found == r.wanted and r.between == r.rest for r in found)


def test_surrogates_never_run_out(spark):
    # Made-up addresses that leave hardly any choice in their own letters.
    texts = [f"a@site{i}.example.org" for i in range(1600)] + [f"Frau {a}{b}" for a in "ABCDEF" for b in "aeiou"]
    found = [r.text for r in replace_personal_data(documents(spark, texts), "key").collect()]
    assert len(set(found)) == len(texts) and not set(found) & set(texts)


def test_one_entity_has_one_surrogate_however_it_is_written(spark):
    # All personal data here is made up for the test.
    texts = ["Frau Anna Weber; Frau Weber; Frau Clara Weber", "Jo.Doe@Mail.example.org; jo.doe@mail.example.org",
             "+1 (469) 555-0100; 469-555-0100; +1.469.555.0100", "+49 30 12345678; +49 (0)30 1234-5678; +493012345678"]
    names, mails, phones, german = (r.text.split("; ") for r in replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect())
    assert len({n.split()[-1] for n in names}) == 1 and "Weber" not in names[0] and len(set(names)) == 3
    assert mails[0] != mails[1] and mails[0].lower() == mails[1]
    for numbers in (phones, german):
        assert len({re.sub(r"\(0\)|\D", "", n)[-10:] for n in numbers}) == 1
    assert re.fullmatch(r"\+49 \(0\)\d\d \d{4}-\d{4}", german[1]) and not german[0].endswith("12345678")


def test_foreign_numbers_and_scripts_are_replaced(spark):
    # All personal data here is made up for the test.
    texts = ["Tel. +49 30 12345678.", "Tel. +33 1 23 45 67 89, 5 Uhr", "王小明@mail.example.org", "محمد@mail.example.org", "łőž@mail.example.org"]
    found = replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()
    assert [r.n_entities for r in found] == [1] * 5
    assert re.fullmatch(r"Tel\. \+49 \d\d \d{8}\.", found[0].text) and "12345678" not in found[0].text
    assert re.fullmatch(r"Tel\. \+33 \d( \d\d){4}, 5 Uhr", found[1].text) and "23 45 67 89" not in found[1].text
    for r, script in zip(found[2:], ["[\u4e00-\u9fff]{3}", "[\u0620-\u06ff]{4}", "[a-z\u0100-\u017f]{3}"], strict=True):
        local = r.text.split("@")[0]
        assert re.fullmatch(script, local) and local != texts[r.doc_id].split("@")[0]
