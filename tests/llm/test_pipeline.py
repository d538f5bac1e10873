from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import jobs
from tests.conftest import tables_dir
from tests.llm.corpus import frame, odd_rows


def test_stages_pass_documents_on(spark):
    folder = tables_dir("sf0.001")
    docs = jobs.documents(spark, folder)
    good = jobs.labels(spark, folder).where("quality = 1 AND toxic = 0").select("doc_id")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder).persist()
        if name != "BPE encoding":
            assert found.schema.names == docs.schema.names and found.dtypes == docs.dtypes
            assert found.exceptAll(docs).isEmpty() or name in ("line dedup", "source mixing")
            assert found.count() > 0.3 * docs.count()
        if name == "quality classifier":
            before = docs.join(good, "doc_id").count()
            assert found.join(good, "doc_id").count() > 0.95 * before
        docs = found
    assert docs.where(F.length("ids") != 4 * F.col("n_tokens")).isEmpty() and docs.count() > 100


def test_stages_take_odd_rows_and_empty_tables(spark):
    folder = tables_dir("sf0.001")
    docs = frame(spark, odd_rows())
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, folder).collect()
        assert rows or name == "quality classifier"
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_run_returns_tokens_of_whole_texts(spark):
    found = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    assert found.where("n_tokens > 0 AND decoded != ''").count() > 100
