"""Find benchmark passages in training texts. DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm import rows
from lakemill.llm.rows import column
from lakemill.operators.joins import bounded_broadcast, fits_broadcast

#: What lies between words: all of ASCII but digits and letters, after lower-casing.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Largest set of window hashes that is sent to every task, and what one takes there.
HASH_SET_BYTES, HASH_BYTES = 256 << 20, 32


def words_of(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    low = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(low, BETWEEN), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, width: int, text: str, item_id: str) -> DataFrame:
    """Each distinct window of the benchmark with its hash, its words and the items that hold it. An
    item with fewer words than a window, but not none, is one window."""
    words = benchmark.select(column(item_id).cast("string").alias("item"), words_of(column(text)).alias("words")).where(F.size("words") > 0)
    sized = words.withColumn("size", F.least(F.size("words"), F.lit(width)))
    windows = sized.select("item", "size", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda i: F.slice("words", i, F.col("size")))).alias("window"))
    return windows.groupBy("size", "window").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("window"))


def benchmark_hits(texts: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Places (``key``, ``at``, ``size``) of the texts' ``words`` that hold one of ``windows``, with its items."""
    places = texts.select("*", F.explode(F.array(*[F.lit(s) for s in sizes])).alias("size")).where(F.size("words") >= F.col("size"))
    places = places.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("at"))
    window = F.slice("words", F.col("at") + 1, F.col("size"))
    places = places.withColumn("hash", F.xxhash64(window))
    hashes = windows.select("hash").distinct()
    if fits_broadcast(hashes, HASH_SET_BYTES // HASH_BYTES):
        met = places.join(F.broadcast(hashes), "hash", "left_semi")
    else:  # places are shuffled without the words, which only those that are left get back
        met = places.drop("words").join(hashes, "hash", "left_semi").join(texts.dropDuplicates(["key"]), "key")
    return met.select("key", "at", "size", window.alias("window")).join(bounded_broadcast(windows.select("window", "items")), "window").drop("window")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, min_percent: int = 5,
                       text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Add what each text holds of the benchmark: ``n_words``, ``n_hit`` (words inside any benchmark
    window of ``width`` words), ``items`` (sorted ids of items with such a window), ``hits`` (place
    and length of each window found) and ``contaminated``: some word is hit, and at least
    ``min_percent`` of all are.

    Null and empty texts have no words, as have benchmark items without any, which match nothing;
    null item ids are left out of ``items``. Rows are judged one by one, also with equal or null ids.

    Only the distinct hashes of the benchmark's windows are broadcast, as a set of at most
    HASH_SET_BYTES, so the texts' windows are scanned in place. The few that are found are compared
    word for word with the benchmark's before they leave, and come back to their row under a key
    made of all its columns. So a text is only shuffled if the caller wants it back. A larger set is
    joined by a shuffle.
    """
    windows = benchmark_windows(benchmark, width, text, item_id)
    sizes = [r["size"] for r in windows.select("size").distinct().orderBy("size").collect()]  # at most ``width`` numbers
    hashable = [column(name) for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    key = F.struct(F.xxhash64(*hashable).alias("first"), F.xxhash64(F.lit("second"), *hashable).alias("second"))  # 128 bits: rows don't share it by chance
    words = words_of(column(text))
    found = benchmark_hits(docs.select(key.alias("key"), words.alias("words")), windows, sizes or [width])
    found = found.groupBy("key").agg(F.collect_set(F.struct("at", "size", "items")).alias("found"))
    joined = rows.packed(docs, text, key=key, n_words=F.size(words).cast("long")).join(found, "key", "left").withColumn(
        "found", F.array_sort(F.coalesce("found", F.array().cast(found.schema["found"].dataType))))
    # words covered by windows in order of their place: each adds what lies beyond the last end
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate("found", start, lambda a, h: F.struct(
        F.greatest(a["end"], h["at"] + h["size"]).alias("end"),
        (a["hit"] + F.greatest(F.lit(0), h["at"] + h["size"] - F.greatest(a["end"], h["at"]))).alias("hit")), lambda a: a["hit"])
    done = joined.select("row", "text", "n_words", covered.alias("n_hit"),
                         F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda h: h["items"])))).alias("items"),
                         F.transform("found", lambda h: F.struct(h["at"].alias("at"), h["size"].alias("size"))).alias("hits"))
    return rows.unpacked(done.withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {int(min_percent)} * n_words")), docs, text)
