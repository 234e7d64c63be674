"""Joins: shuffled and size-checked broadcast equi-joins, derived keys, band joins, matrix product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Largest side, in rows, that is ever shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; larger inputs are left to a
    shuffled join (and to adaptive execution, which may still broadcast at run time)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def inner_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Equi-join keeping both sides' values; null keys match nothing (SQL semantics)."""
    return left.join(right, on=key, how="inner")


def broadcast_lookup(big: DataFrame, small: DataFrame, key: str, max_rows: int = BROADCAST_ROW_LIMIT,
                     check_unique: bool = True) -> DataFrame:
    """Map-side inner join against a small lookup with unique keys.

    The lookup's keys are checked to be unique at any size, and its size is checked before it is
    broadcast. A lookup over the limit falls back to a shuffled join with the same result.
    """
    if check_unique and not small.groupBy(key).count().where(F.col("count") > 1).isEmpty():
        raise ValueError(f"lookup keys in column {key!r} are not unique")
    if not fits_broadcast(small, max_rows):
        return inner_join(big, small, key)
    return big.join(F.broadcast(small), on=key, how="inner")


def join_on_derived_key(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                        name: str = "key") -> DataFrame:
    """Key both sides by an expression (for example a string length) and join many-to-many."""
    lk = left.withColumn(name, left_key)
    rk = right.withColumn(name, right_key)
    return lk.join(rk, on=name, how="inner")


def band_self_join(df: DataFrame, group: Sequence[str], pos: str, width: int = 5,
                   value: str | None = None) -> DataFrame:
    """Ordered pairs inside a group whose positions differ by 1..width.

    An equi-join on (group, position bin) plus a range residual: each row on the right is placed
    in its own bin and the bin before, so every pair within ``width`` meets in exactly one bin
    and no group is joined quadratically.
    """
    group = list(group)
    cols = group + [pos] + ([value] if value else [])
    left = df.select(*cols).withColumn("__bin", F.floor(F.col(pos) / width))
    right = (df.select(*[F.col(c).alias(f"r_{c}") for c in cols])
             .withColumn("__rb", F.floor(F.col(f"r_{pos}") / width))
             .withColumn("__bin", F.explode(F.array(F.col("__rb"), F.col("__rb") - 1))))
    cond = [left[c] == right[f"r_{c}"] for c in group] + [left["__bin"] == right["__bin"]]
    gap = right[f"r_{pos}"] - left[pos]
    pairs = left.join(right, cond, "inner").where((gap >= 1) & (gap <= width))
    out = [left[c] for c in group] + [left[pos].alias(f"{pos}1"), right[f"r_{pos}"].alias(f"{pos}2")]
    if value:
        out += [left[value].alias(f"{value}1"), right[f"r_{value}"].alias(f"{value}2")]
    return pairs.select(*out)


def matrix_multiply(a: DataFrame, b: DataFrame, i: str = "i", k: str = "k", j: str = "j",
                    v: str = "v", out: str = "v") -> DataFrame:
    """Sparse product of (i, k, v) and (k, j, v) triples: join on k, sum products per (i, j).

    Only cells with at least one contributing product appear. Integer entries are multiplied and
    summed as 64-bit integers; a double-precision sum of the same products checks every cell, and
    a cell whose integer sum overflowed raises an error instead of returning a wrapped value.
    Other entries use double arithmetic.
    """
    integral = all(isinstance(df.schema[v].dataType, IntegralType) for df in (a, b))
    cast = "bigint" if integral else "double"
    left = a.select(F.col(i).alias("__i"), F.col(k).alias("__k"), F.col(v).cast(cast).alias("__a"))
    right = b.select(F.col(k).alias("__k"), F.col(j).alias("__j"), F.col(v).cast(cast).alias("__b"))
    cells = left.join(right, "__k").groupBy(F.col("__i").alias(i), F.col("__j").alias(j))
    if not integral:
        return cells.agg(F.sum(F.col("__a") * F.col("__b")).alias(out))
    approx = F.col("__a").cast("double") * F.col("__b").cast("double")
    sums = cells.agg(F.sum(F.col("__a") * F.col("__b")).alias("__exact"), F.sum(approx).alias("__approx"),
                     F.sum(F.abs(approx)).alias("__size"))
    fits = F.abs(F.col("__approx") - F.col("__exact")) <= F.col("__size") * F.lit(1e-6) + F.lit(1.0)
    checked = F.when(fits, F.col("__exact")).otherwise(
        F.raise_error(F.lit("matrix product cell exceeds 64-bit integers")).cast("bigint"))
    return sums.select(i, j, checked.alias(out))
