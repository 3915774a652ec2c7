"""The whole pipeline on small rows and on a sample corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_drop_what_they_should(spark):
    documents = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir("sf0.01"))
    assert out.columns == [*documents.columns, "shard", "slot"]
    rows = out.toPandas()
    assert 0 < len(rows) < documents.count()
    assert rows.text.is_unique and not rows.duplicated(["shard", "slot"]).any()


def test_stages_take_empty_tables(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("odd")).count() == 0


def test_stages_keep_given_columns(spark):
    """Columns with the names of what the stages work out for themselves."""
    names = ["topic", "n_words", "score", "predicted", "spans", "item_ids", "n_hit", "drawn", "probability", "key"]
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, data_dir("odd"))
        assert kept.columns == docs.columns, name
        assert not kept.isEmpty() and kept.where(" or ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).isEmpty(), name
