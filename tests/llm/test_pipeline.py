from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_what_is_left(spark, sf0001):
    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = before
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == before.columns, name
        docs.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/stage-{name}")
        docs = spark.read.parquet(path)
        assert docs.count() > 0.5 * before.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()
