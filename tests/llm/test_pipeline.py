"""The corpus pipeline's stages on small tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_of_documents(spark):
    source = data_dir("odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").selectExpr("*", "1 as size", "'x' as `copy`")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns or name == "sharding"
        assert kept.count() > 0


def test_run(spark):
    kept = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert {x.shard for x in kept.select("shard").distinct().collect()} <= {*range(40)}
    assert kept.select("doc_id").distinct().count() > 50


def test_no_documents(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0
