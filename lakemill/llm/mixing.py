"""Mix the sources of a corpus to target weights, by whole copies of documents.

Each document of a source should be taken equally often, say 0.7 or 1.3 times. Pivotal rounding
makes these numbers whole: of two documents, one gives words to the other until either has a whole
number of copies, in a random direction that changes neither's expected copies. So the source keeps
its words throughout. Blocks of documents settle on their own and pass their one open document on
to the next level of a reduction tree; only the last one of a source has to be rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.llm import rows
from lakemill.operators.joins import bounded_broadcast
from lakemill.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that settle together, and equal rows that count as one document.
BLOCK = 256


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Share ``budget`` times all words among the sources, by weight.

    ``sources`` has ``name`` and ``source_size``; this adds ``target``. The weights go to the
    sources in the order of their names, without a name last, and repeat. No target exceeds
    ``most`` times its source's size: what is over goes to the other sources by weight.

    Sources fill up in the order of size per weight, so two running sums tell which ones are full,
    without repeated sharing. The sums take one row for each source, not for each document.
    """
    by_name = Window.orderBy(F.col("name").asc_nulls_last())
    whole, filling = Window.partitionBy(), Window.orderBy("level", "place").rowsBetween(Window.unboundedPreceding, 0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    left = F.sum("weight").over(whole) - F.sum("weight").over(filling)
    held = F.sum("room").over(filling) + F.col("level") * left
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(whole), F.lit(0.0))
    return (sources.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumns({"weight": weight, "room": F.col("source_size") * float(most), "words": budget * F.sum("source_size").over(whole)})
            .withColumn("level", F.col("room") / F.col("weight")).withColumn("full", held <= F.col("words"))
            .withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * F.try_divide(F.col("words") - taken, open_weight)))
            .select(*sources.columns, "target"))


def _in_order() -> Column:
    """A group's units, by their field ``order``. Spark can't sort rows that hold maps by itself."""
    return F.array_sort(F.collect_list("unit"), lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0))


def _transfer(state: Column, other: Column) -> Column:
    """Move words between the document held open and the next one until one is settled; its share
    is then 0 or 1. The other is held open for the next step."""
    held = state["held"]
    a, b = held["size"] * held["share"], other["size"] * other["share"]
    gain, loss = F.least(held["size"] - a, b), F.least(a, other["size"] - b)
    rises = other["chance"] * (gain + loss) < loss
    now = a + F.when(rises, gain).otherwise(-loss)
    settled = F.when(rises, held["size"] - a <= b).otherwise(a <= other["size"] - b)
    bounded = lambda share: F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
    held = held.withField("share", F.when(settled, rises.cast("double")).otherwise(bounded(now / held["size"])))
    other = other.withField("share", F.when(settled, bounded((a + b - now) / other["size"])).otherwise((~rises).cast("double")))
    return F.struct(F.when(settled, other).otherwise(held).alias("held"),
                    F.concat(state["done"], F.array(F.when(settled, held).otherwise(other))).alias("done"))


def _settle(units: DataFrame, level: int) -> DataFrame:
    """Settle all open units of each block but one. Large documents go first, so that the one left
    over is small. ``units`` has ``name``, ``documents`` (of the source) and the struct ``unit``."""
    blocks = F.ceil(F.col("documents") / BLOCK ** (level + 1))
    drawn = F.xxhash64("unit.draw", F.lit(level))
    chance = F.pmod(F.xxhash64(drawn), F.lit(1 << 53)) / float(1 << 53)
    unit = F.col("unit").withField("chance", chance).withField("order", F.struct(-F.col("unit.size"), drawn))
    together = units.withColumn("unit", unit).groupBy("name", "documents", F.pmod(drawn, blocks).alias("block")).agg(_in_order().alias("units"))
    start = F.struct(F.element_at("units", 1).alias("held"), F.slice("units", 1, 0).alias("done"))
    settled = F.aggregate(F.slice("units", 2, BLOCK ** 2), start, _transfer, lambda s: F.concat(s["done"], F.array(s["held"])))
    return together.select("name", "documents", F.explode(settled).alias("unit"))


def _round(units: DataFrame) -> DataFrame:
    """Round the last open document of each source. The words that this adds or takes are made up
    for by other documents of the last block, from large to small, as far as that helps."""
    words = F.col("unit.size") * (F.col("unit.share") - F.round("unit.share"))
    together = units.groupBy("name", "documents").agg(F.sum(words).alias("owed"), _in_order().alias("units"))

    def make_up(state: Column, unit: Column) -> Column:
        share = F.round(unit["share"])
        less = state["owed"] - unit["size"] * (1 - 2 * share)
        helps = F.abs(less) < F.abs(state["owed"])
        return F.struct(F.when(helps, less).otherwise(state["owed"]).alias("owed"),
                        F.concat(state["done"], F.array(unit.withField("share", F.when(helps, 1 - share).otherwise(share)))).alias("done"))

    start = F.struct("owed", F.slice("units", 1, 0).alias("done"))
    return together.select("name", "documents", F.explode(F.aggregate("units", start, make_up, lambda s: s["done"])).alias("unit"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1,), budget: float = 1.0, most: float = 2.0, seed: int = 42,
                source: str = "source", text: str = "text") -> DataFrame:
    """How often a mix takes each document, so that every source's words come near its target.

    For ``weights``, ``budget`` and ``most`` see :func:`source_targets`. Returns the columns of
    ``docs`` but for the text, and ``size`` (words), ``source_size``, ``target`` (its source's),
    ``copies`` and ``taken`` (words, repeats counted). Every document of a source is expected
    equally often; its copies are that number rounded up or down. A source misses its target by
    half a document at most, mostly by a few words. Null texts have no words and nothing to take.

    The choice depends on ``seed`` and the rows alone, so reruns agree. Rows that are equal but for
    their texts' spelling share their copies evenly. The texts are read once and never shuffled.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "mix")
    wrapped = rows.packed(docs, text)
    hashed = [F.col(f"row.`{c}`") for c, kind in docs.dtypes if c != text and "map<" not in kind and "variant" not in kind]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    equal = wrapped.groupBy("row", size.alias("size")).agg(F.count(F.lit(1)).alias("rows"))
    parts = equal.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / BLOCK))))
    parts.select("row", "size", F.least(F.lit(BLOCK), F.col("rows") - F.col("part") * BLOCK).alias("rows"),
                 F.xxhash64(F.lit(seed), "size", "part", *hashed).alias("draw")).write.parquet(f"{folder}/documents")
    units = spark.read.parquet(f"{folder}/documents").withColumn("name", F.col(f"row.`{source}`"))

    sources = units.groupBy("name").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("documents"))
    source_targets(sources, weights, budget, most).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    largest = sources.agg(F.max("documents")).first()[0] or 0

    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col("rows")
    share = F.when(F.col("size") > 0, expected - F.floor(expected)).otherwise(0.0)
    unit = F.struct("row", "size", "rows", "draw", "source_size", "target", F.floor(expected).alias("copies"), share.alias("share"),
                    F.lit(0.0).alias("chance"), F.struct(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("order"))
    named = sources.withColumnRenamed("name", "of")
    units = units.join(bounded_broadcast(named), F.col("name").eqNullSafe(F.col("of"))).select("name", "documents", unit.alias("unit"))

    is_open = (F.col("unit.share") > 0) & (F.col("unit.share") < 1)
    done, level = units.where(~is_open), 0
    while True:
        _settle(units.where(is_open), level).write.parquet(f"{folder}/level-{level}")
        units, level = spark.read.parquet(f"{folder}/level-{level}"), level + 1
        if BLOCK ** level >= largest:  # one block for each source
            break
        done = done.unionByName(units.where(~is_open))
    done = done.unionByName(_round(units))

    copies = F.col("unit.copies") + F.col("unit.share").cast("long")
    each = done.select("unit", copies.alias("all"), F.explode(F.sequence(F.lit(1), F.col("unit.rows"))).alias("nth"))
    own = F.floor(F.col("all") / F.col("unit.rows")) + (F.col("nth") <= F.col("all") % F.col("unit.rows")).cast("long")
    names = ("size", "source_size", "target", "copies", "taken")
    return each.withColumn("own", own).select(
        *[F.col(f"unit.row.`{c}`").alias(c) for c in docs.columns if c != text and c not in names],
        *[F.col(f"unit.{c}") for c in names[:3]], F.col("own").alias("copies"), (F.col("own") * F.col("unit.size")).alias("taken"))


def taken_texts(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as ``mix`` takes it, numbered from 1
    in ``copy``. Needs ids that are neither missing nor repeated, as they tell which text is meant."""
    if not mix.groupBy(doc_id).count().where((F.col("count") > 1) | rows.column(doc_id).isNull()).isEmpty():
        raise ValueError(f"column {doc_id!r} does not identify the documents")
    chosen = mix.where("copies > 0").select(rows.column(doc_id), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
    return docs.drop("copy").join(chosen, doc_id)
