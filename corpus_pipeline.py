"""Prepare web documents for training: drop junk, shared lines, near copies and benchmark passages,
then pack the rest into sequences.

Every stage works on all that the one before it kept, and its result is a written table, so a lost
executor or a restarted stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import contamination, lines, packing, quality, simhash
from lakemill.session import fresh_dir, table_path


def _slim(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that no operator's own columns can
    replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(None).alias("none")])).alias("others"))


def _as_documents(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents, with the length of the text as it is now."""
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return done.select(*[column.alias(c) for c, column in columns.items()])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier gives a chance under 0.3 of being good."""
    scored = quality.score_quality(_slim(docs), spark.read.parquet(table_path(sf_dir, "labels")))
    return _as_documents(scored.where("score >= 0.3"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of all documents that ten or more documents have."""
    return _as_documents(lines.drop_shared_lines(_slim(docs), min_docs=10), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any one if
    none has an id. Ids may repeat, so each row gets a number of its own, fixed by writing it."""
    path = fresh_dir(spark, "numbered-documents")
    _slim(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash.group_near_duplicates(numbered.select(key.alias("key"), "text"), shingle=3, reach=2, doc_id="key")
    copies = groups.where("key != component_id").select("key.row")
    return _as_documents(numbered.join(copies, "row", "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages by a twentieth or more."""
    found = contamination.find_contamination(_slim(docs), spark.read.parquet(table_path(sf_dir, "benchmark")), width=13, min_percent=5)
    return _as_documents(found.where("not contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096, one row per piece of a document."""
    return packing.pack_texts(docs.select("doc_id", "text"), length=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
