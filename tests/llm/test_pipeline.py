import os

import corpus_pipeline


def test_every_stage_narrows_or_mixes_what_the_last_one_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert kept.schema == docs.schema and kept.count() > 0
        assert kept.exceptAll(docs).isEmpty() or name == "source mix"
        assert kept.distinct().exceptAll(docs.distinct()).isEmpty()
        docs = kept
    ids = corpus_pipeline.encode(spark, docs, folder)
    assert ids.count() == docs.count() and ids.filter("not exact").isEmpty()


def test_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
