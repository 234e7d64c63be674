"""Generic relational operators: projection, filters, grouping, ordering and ordinals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def project(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in that order, renaming through ``renames`` (old -> new)."""
    renames = dict(renames or {})
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def filter_in(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Rows whose value is one of ``values`` (exact match; pushed to the scan as an IN filter)."""
    return df.where(F.col(column).isin(list(values)))


def filter_observed_range(df: DataFrame, column: str, value: str, lo: int = 1960, hi: int = 2024) -> DataFrame:
    """Rows with ``lo <= column <= hi`` and a non-null ``value``."""
    return df.where(F.col(column).between(lo, hi) & F.col(value).isNotNull())


def repeat_rows(df: DataFrame, column: str, n: int = 3, flatten: bool = True,
                keep: Sequence[str] = ()) -> DataFrame:
    """Repeat a value n times: as n rows (``flatten``) or as one array column of n copies."""
    copies = F.array_repeat(F.col(column), F.lit(n))
    if flatten:
        return df.select(*keep, F.explode(copies).alias(column))
    return df.select(*keep, copies.alias(column))


def key_by(df: DataFrame, key_expr: Column, name: str = "key") -> DataFrame:
    """Add a computed key column."""
    return df.withColumn(name, key_expr)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: str | Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Mean of non-null values per group; null when a group has none."""
    return df.groupBy(*_cols(keys)).agg(F.avg(column).alias(name or f"avg_{column}"))


def collect_by_key(df: DataFrame, key: str, column: str, name: str | None = None) -> DataFrame:
    """Sorted list of a group's values, duplicates kept (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(column)).alias(name or column))


def concat_by_key(df: DataFrame, key: str, column: str, sep: str = "#", name: str | None = None) -> DataFrame:
    """A group's values, sorted, joined into one text with ``sep``."""
    return df.groupBy(key).agg(
        F.array_join(F.sort_array(F.collect_list(column)), sep).alias(name or column))


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One row: rows matching ``predicate`` (null counts as not matching)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def observe_count(df: DataFrame, predicate: Column, name: str = "count") -> tuple[DataFrame, Observation]:
    """Attach a side metric: the matching-row count, filled in when an action runs over ``df``."""
    observation = Observation(name)
    observed = df.observe(observation, F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))
    return observed, observation


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Total order by ``keys`` (Columns may carry asc/desc and null placement)."""
    return df.orderBy(*keys)


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows in ``order`` (a top-k, not a full sort); n = 0 gives no rows."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return df.orderBy(*order).limit(n)


def top_groups_by_mean(df: DataFrame, keys: str | Sequence[str], column: str, k: int = 5,
                       name: str = "mean") -> DataFrame:
    """The k groups with the highest mean (each row weighs 1); nulls last, ties by key."""
    keys = _cols(keys)
    agg = df.groupBy(*keys).agg(F.avg(column).alias(name))
    return agg.orderBy(F.desc_nulls_last(name), *[F.asc(k_) for k_ in keys]).limit(k)


def top_groups_by_sum(df: DataFrame, keys: str | Sequence[str], column: str, k: int = 3,
                      name: str = "total") -> DataFrame:
    """The k groups with the largest sum; nulls last, ties by key."""
    keys = _cols(keys)
    agg = df.groupBy(*keys).agg(F.sum(column).alias(name))
    return agg.orderBy(F.desc_nulls_last(name), *[F.asc(k_) for k_ in keys]).limit(k)


def best_group(df: DataFrame, key: str, column: str, name: str = "mean") -> DataFrame:
    """The single group with the highest mean, with that mean; null keys and means are skipped."""
    means = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(column).alias(name))
    return means.where(F.col(name).isNotNull()).orderBy(F.desc(name), F.asc(key)).limit(1)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key. The survivor is the row with the smallest ``order`` values (all other
    columns by default), so reruns pick the same row; partial aggregation keeps hot keys cheap."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    order = list(order) if order else rest
    survivor = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(survivor.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def conflicting_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys whose rows hold two different values or more, with their number, the lowest and the highest."""
    different = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return (different.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_values"), F.min(value).alias("low"), F.max(value).alias("high"))
            .where("distinct_values > 1"))


def _blocked(df: DataFrame, partition: Sequence[str], order: str, block_size: int) -> DataFrame:
    """Rows shuffled once by (partition key, block of ``block_size`` order values).

    ``__pk`` packs the partition columns into one struct, which is never null and compares null
    fields as equal, so rows with null keys are kept. Every later step (block sums, the join with
    block offsets, the per-block window) reads this one shuffle, which Spark reuses, so the input
    is scanned and shuffled once.
    """
    # The block key is made non-nullable so the join on it infers no null filter, which would be
    # pushed below one copy of the shuffle and keep the copies from being shared.
    keyed = df.withColumns({"__pk": F.struct(*[F.col(c) for c in partition]),
                            "__block": F.coalesce(F.floor(F.col(order) / F.lit(block_size)), F.lit(0))})
    return keyed.repartition("__pk", "__block")


def _block_offsets(sums: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per (key, block): sum of the earlier blocks and of the whole key, for each value name."""
    before = Window.partitionBy("__pk").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("__pk")
    return sums.select(
        "__pk", "__block",
        *[F.coalesce(F.sum(f"__s_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in names],
        *[F.sum(f"__s_{n}").over(whole).alias(f"__t_{n}") for n in names])


def running_totals(df: DataFrame, partition: Sequence[str], order: str, values: Mapping[str, Column],
                   block_size: int = 1 << 16) -> DataFrame:
    """For each row, per value: the sum over earlier rows of its partition (``<name>_before``,
    ordered by the integer ``order`` column) and over the whole partition (``<name>_total``).

    Computed in two levels: block sums (one row per ``block_size`` consecutive order values) get
    running offsets from a small window, and rows add the sum of earlier rows inside their block.
    No task ever holds a whole partition key, so one huge key is fine.
    """
    names = list(values)
    base = _blocked(df.withColumns({f"__v_{n}": values[n] for n in names}), partition, order, block_size)
    sums = base.groupBy("__pk", "__block").agg(*[F.sum(f"__v_{n}").alias(f"__s_{n}") for n in names])
    joined = base.join(_block_offsets(sums, names), ["__pk", "__block"])
    inside = Window.partitionBy("__pk", "__block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = [F.col(c) for c in df.columns]
    out += [(F.col(f"__o_{n}") + F.coalesce(F.sum(f"__v_{n}").over(inside), F.lit(0))).alias(f"{n}_before")
            for n in names]
    out += [F.col(f"__t_{n}").alias(f"{n}_total") for n in names]
    return joined.select(*out)


def assign_ordinals(df: DataFrame, partition: Sequence[str], order: str, tie_break: Sequence[str] = (),
                    name: str = "ordinal", block_size: int = 1 << 16) -> DataFrame:
    """Zero-based ordinal of each row within ``partition`` by an integer ``order`` column (ties
    broken by ``tie_break``).

    A plain ``row_number`` window sends a whole partition to one task. Here rows are grouped into
    blocks of ``block_size`` consecutive order values: block sizes are counted, their running
    offsets come from a small window per key, and each row's ordinal is its block offset plus its
    row number inside the block. A hot partition therefore spreads over many tasks. ``order``
    values should be dense-ish integers (line numbers, running counters).
    """
    base = _blocked(df, partition, order, block_size)
    sums = base.groupBy("__pk", "__block").agg(F.count(F.lit(1)).alias("__s_n"))
    joined = base.join(_block_offsets(sums, ["n"]), ["__pk", "__block"])
    inside = Window.partitionBy("__pk", "__block").orderBy(order, *tie_break)
    return joined.select(*df.columns, (F.col("__o_n") + F.row_number().over(inside) - 1).alias(name))


def with_next(df: DataFrame, partition: Sequence[str], order: str, value: str, name: str = "next", block_size: int = 1 << 16) -> DataFrame:
    """Add the ``value`` of the following row of the same partition, by an integer ``order`` column
    without ties; null for the last row.

    Rows look ahead inside blocks of ``block_size`` order values. The last row of a block takes the
    first value of the partition's next block, so no task holds a whole partition.
    """
    base = _blocked(df.withColumn("__value", F.struct(value)), partition, order, block_size)
    firsts = base.groupBy("__pk", "__block").agg(F.min_by("__value", order).alias("__first"))
    after = firsts.select("__pk", "__block", F.lead("__first").over(Window.partitionBy("__pk").orderBy("__block")).alias("__after"))
    inside = F.lead("__value").over(Window.partitionBy("__pk", "__block").orderBy(order))
    joined = base.join(after, ["__pk", "__block"]).withColumn("__next", F.coalesce(inside, F.col("__after")))
    return joined.select(*df.columns, F.col(f"__next.{value}").alias(name))
