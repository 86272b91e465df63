"""Each stage of the corpus pipeline decides on its own input and keeps clean documents."""

import corpus_pipeline


def test_stages_over_small_odd_tables(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    docs = docs.unionAll(docs.limit(5)).unionAll(docs.limit(3).selectExpr("doc_id + 100000", "null", "lang", "source", "n_chars"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name)
        assert docs.columns == columns
    assert 0.7 * before < docs.count() < before
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.where("ids is null or octet_length(ids) != 4 * length").count() == 0
