"""Named corpus queries over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import (backoff, contamination, fill_in_middle, lines, mixing, packing, passages, personal_data, quality, simhash,
                          toxicity, whitening)
from lakemill.session import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def _fold(parts: int):
    """A fixed part of the documents, from 0 to ``parts`` - 1, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every text under a word model of four fifths of the documents."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", (_fold(5) == 1).alias("held_out"))
    return backoff.score_texts(docs, ~F.col("held_out")).drop("text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every text and whether it is kept: the fixed rules first, then a classifier
    fitted on the labelled documents."""
    return quality.judge_quality(_documents(spark, tables_dir).select("doc_id", "text"), _labels(spark, tables_dir)).drop("text")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in sequences of 4096: each piece's place and a checksum of its ids."""
    pieces = packing.pack_texts(_documents(spark, tables_dir).select("doc_id", "text"), length=4096)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of texts whose fingerprints of three-word shingles differ in two bits or fewer."""
    groups = simhash.group_near_duplicates(_documents(spark, tables_dir).select("doc_id", "text"), shingle=3, reach=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each text is good, learned without the labels of a held-out fifth."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    scored = quality.score_quality(docs, _labels(spark, tables_dir).where(_fold(5) != 0))
    return scored.drop("text").withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies inside 13-word passages of benchmark items, and of which."""
    found = contamination.find_contamination(_documents(spark, tables_dir).select("doc_id", "text"), spark.read.parquet(table_path(tables_dir, "benchmark")), width=13, min_percent=5)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: certain finds by kind with a digest of their places, and all
    spans, as kind:start:end."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir).select("doc_id", "text"))
    written = lambda kind, s: F.concat_ws(":", kind, s["start"], s["end"])
    listed = lambda kind: F.transform(kind, lambda s: written(F.lit(kind), s))
    base = F.concat(*[listed(k) for k in personal_data.KINDS])
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", lambda s: written(s["kind"], s)), ",").alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each text is toxic, learned without the labels of a held-out quarter."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", (_fold(4) == 2).alias("held_out"))
    scored = toxicity.score_toxicity(docs, _labels(spark, tables_dir).where(_fold(4) != 2))
    return scored.drop("text").withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document holds: word counts and a
    digest of the kept words."""
    kept = passages.drop_repeated_passages(_documents(spark, tables_dir).select("doc_id", "text"), width=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and a digest of
    what is left of each text."""
    kept = lines.drop_shared_lines(_documents(spark, tables_dir).select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of the documents rearranged so that their middle comes last: where they were cut, and
    digests of the output and of the text restored from it."""
    moved = fill_in_middle.rearrange_texts(_documents(spark, tables_dir).select("doc_id", "text"), seed=42, percent=50, suffix_first=80)
    back = fill_in_middle.restore_texts(moved.withColumn("output_sha256", F.sha2("text", 256)))
    return back.withColumn("restored_sha256", F.sha2("text", 256)).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, its sources
    weighing 3, 1 and 2 in turn and none taken more than twice."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "source")
    return mixing.mix_sources(docs, weights=(3, 1, 2), budget=1.5, most=2).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened principal components of every usable embedding, one a row."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    white = whitening.whiten(vectors, most=32)
    each = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
                       "of.whitened", "of.explained", "identity_error")
