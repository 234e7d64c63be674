from pyspark.sql import functions as F

from lakemill.llm import passages, rows


def test_repeated_rows_of_a_file_spread(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b c d").alias("text")).coalesce(1).write.parquet(path)
    docs = spark.read.parquet(path)
    for table in (docs, docs.select("text", F.struct("doc_id").alias("others")).where("text is not null")):
        chunks = table.select(rows.spread_chunk(table, 8).alias("chunk")).groupBy("chunk").count().collect()
        assert len(chunks) == 8 and max(r["count"] for r in chunks) < 100
    done = passages.drop_repeated_passages(docs, 3, chunk_bytes=200)
    assert done.where("n_removed = 0").count() == 400  # no document has a smaller id than another


def test_other_tables_are_dealt_by_their_columns(spark):
    docs = spark.range(1000).groupBy("id").count()
    assert docs.select(rows.spread_chunk(docs, 8).alias("chunk")).distinct().count() == 8
