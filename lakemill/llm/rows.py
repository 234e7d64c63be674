"""Carry a table's own columns past an operator, whatever their names and number."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    return F.col(f"`{name}`")


def packed(docs: DataFrame, text: str = "text", **more: Column) -> DataFrame:
    """``text``, every other column inside one struct ``row``, and the columns named in ``more``."""
    rest = [column(c) for c in docs.columns if c != text]
    row = F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))
    return docs.select(row.alias("row"), column(text).cast("string").alias("text"), *[c.alias(name) for name, c in more.items()])


def unpacked(done: DataFrame, like: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``like`` in their order, then the operator's own. An input column that has
    the name of an operator's column gives way to it."""
    own = [c for c in done.columns if c not in ("row", "text")]
    kept = [c for c in like.columns if c not in own]
    return done.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in kept], *own)


def _hashable(docs: DataFrame) -> list[Column]:
    return [column(name) for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]


def row_chunk(docs: DataFrame, n: int) -> Column:
    """Deal rows into ``n`` chunks by all their columns, so equal texts of different rows spread."""
    return F.pmod(F.xxhash64(*_hashable(docs)), F.lit(n)).cast("int")


def spread_chunk(docs: DataFrame, n: int) -> Column:
    """As ``row_chunk``, but rows that repeat in all columns spread too, by their places in their
    Parquet files: unlike a row number, a place stays the same when a lost task runs again. Tables
    that don't know it, as they come from a join, a grouping or other files, are dealt by
    ``row_chunk``."""
    place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    try:
        docs.select(*place).schema
    except AnalysisException:
        return row_chunk(docs, n)
    return F.pmod(F.xxhash64(*_hashable(docs), *place), F.lit(n)).cast("int")
