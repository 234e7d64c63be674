"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.session import fresh_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the links
    ``a`` - ``b``. Nodes are longs; links may repeat and loop.

    Alternates two steps that keep components as they are: every node points its larger neighbours
    to its smallest one, then its smaller ones too. Hubs split into stars at once, so the number of
    rounds grows with the logarithm of the longest path. Each round is a written table, so a lost
    executor never repeats earlier rounds.
    """
    spark = links.sparkSession

    def written(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def toward_least(edges: DataFrame, of_larger: bool) -> DataFrame:
        """a > b in ``edges``. Links from each node's neighbours to the least of them and itself."""
        ends = edges.union(edges.select("b", "a")) if of_larger else edges
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = ends.join(least, "a")
        if of_larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return moved.where("a != b").distinct()

    edges, before = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while before[0]:
        edges, now = written(toward_least(toward_least(edges, True), False))
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
