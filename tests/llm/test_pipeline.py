import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_documents_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.schema.simpleString() == docs.schema.simpleString() and left <= ids and len(left) > len(ids) / 2, name
        docs, ids = kept, left
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, sf001).select("doc_id").collect()} == ids


def test_one_of_each_group_of_near_copies_stays(spark):
    """Invented texts; ids repeat or are missing."""
    a, b, c = (" ".join(f"{word}{i}" for i in range(60)) for word in ("oak", "elm", "fir"))
    rows = [(5, a), (1, a), (1, a), (None, a), (None, b), (None, b), (5, c)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 1), (b, None), (c, 5)])


def test_columns_named_like_the_operators_own_stay(spark, sf001):
    names = ["score", "row", "_row", "others", "key", "component_id", "n_words", "hits", "fingerprint", "a.b"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.col("doc_id") * 10 + i)
    for label, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, label
        rows = kept.collect()
        assert rows and all(r[name] == r.doc_id * 10 + i for r in rows for i, name in enumerate(names)), label


def test_no_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
