import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_reject(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = corpus_pipeline.stored(stage(spark, docs, small), name)
        assert path.columns == columns, name
        after = path.count()
        assert 0 < after <= before, name
        docs, before = path, after
    packed = corpus_pipeline.sequences(spark, docs, small)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_tables(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0
