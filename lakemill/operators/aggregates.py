"""Aggregations beyond a single groupBy: approximate quantiles, column profiles, ranked totals
and outcome rates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lakemill.operators.relational import running_totals


def sketch_accuracy(rel_error: float) -> int:
    """Accuracy argument of ``percentile_approx`` for a rank error bound.

    The sketch is asked for half the allowed error so its guarantee holds with room to spare.
    """
    if rel_error <= 0:
        raise ValueError("rel_error must be positive; use exact_quantiles for 0")
    return int(math.ceil(2.0 / rel_error))


def quantile_column(column: str | Column, probs: Sequence[float] | float, rel_error: float = 0.01) -> Column:
    """Approximate quantile(s): values whose rank is within rel_error * n of p * n (nulls ignored)."""
    col = F.col(column) if isinstance(column, str) else column
    p = list(probs) if isinstance(probs, (list, tuple)) else probs
    return F.percentile_approx(col, p, sketch_accuracy(rel_error))


def quantiles(df: DataFrame, column: str, probs: Sequence[float], rel_error: float = 0.01,
              names: Sequence[str] | None = None) -> DataFrame:
    """One row of approximate quantiles (``rel_error > 0``) or exact lower quantiles (``0``)."""
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    if rel_error == 0:
        exprs = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{column}`)").alias(n)
                 for p, n in zip(probs, names)]
        return df.agg(*exprs)
    q = df.agg(quantile_column(column, list(probs), rel_error).alias("__q"))
    return q.select(*[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of the non-null values per key: the mean of the two middle ones if their number
    is even. Keys without values have no row.

    Equal values are counted first. Running counts over blocks of values then tell which value holds
    the middle ranks, so a key of any size spreads over many tasks.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    ranked = running_totals(counted, keys, "__v", {"__rank": F.col("__n")})
    holds = lambda rank: (F.col("__rank_before") <= rank) & (rank < F.col("__rank_before") + F.col("__n"))
    lower, upper = F.floor((F.col("__rank_total") - 1) / 2), F.floor(F.col("__rank_total") / 2)
    share = (holds(lower).cast("int") + holds(upper).cast("int")) / 2
    return ranked.withColumn("__share", share).where("__share > 0").groupBy(*keys).agg(F.sum(F.col("__v") * F.col("__share")).alias(name))


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every column, one row per column.

    Numeric columns fill ``mean``, ``stddev``, ``min_num`` and ``max_num``; text columns fill
    ``min_str`` and ``max_str`` (code-point order). Everything is computed in one aggregation and
    turned into rows with ``inline``, keeping the true types instead of ``describe()``'s text.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count(col).alias(f"c{i}"))
        if isinstance(types[c], NumericType):
            d = col.cast("double")
            aggs += [F.avg(d).alias(f"m{i}"), F.stddev_samp(d).alias(f"s{i}"),
                     F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                 F.col(f"lo{i}").alias("min_num"), F.col(f"hi{i}").alias("max_num"),
                                 F.lit(None).cast("string").alias("min_str"),
                                 F.lit(None).cast("string").alias("max_str")))
        else:
            s = col.cast(StringType())
            aggs += [F.min(s).alias(f"lo{i}"), F.max(s).alias(f"hi{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                                 F.lit(None).cast("double").alias("mean"),
                                 F.lit(None).cast("double").alias("stddev"),
                                 F.lit(None).cast("double").alias("min_num"),
                                 F.lit(None).cast("double").alias("max_num"),
                                 F.col(f"lo{i}").alias("min_str"), F.col(f"hi{i}").alias("max_str")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def rank_column_totals(df: DataFrame, labels: Mapping[str, str], k: int | None = None,
                       label: str = "reason", total: str = "total") -> DataFrame:
    """Sum each listed column over all rows, turn the sums into (label, total) rows and rank them
    descending (ties by label). ``k`` keeps the first k rows, ``k=1`` the largest."""
    sums = df.agg(*[F.sum(c).alias(f"t{i}") for i, c in enumerate(labels)])
    rows = [F.struct(F.lit(name).alias(label), F.col(f"t{i}").cast("double").alias(total))
            for i, name in enumerate(labels.values())]
    ranked = sums.select(F.inline(F.array(*rows))).orderBy(F.desc_nulls_last(total), F.asc(label))
    return ranked.limit(k) if k is not None else ranked


def round_half_up(value: Column, places: int) -> Column:
    """Round half up at ``places`` decimals (on the decimal value, then back to double)."""
    return F.round(value.cast("decimal(38,18)"), places).cast("double")


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half up at ``places`` decimals, divided as decimals so a tie such as
    1/8 at 2 places is never lost to binary rounding; a zero denominator gives null."""
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(q, places).cast("double")


def outcome_rate(df: DataFrame, keys: Sequence[str], outcome: str, names: Mapping[str, str],
                 extra: Sequence[Column] = (), places: int = 4) -> DataFrame:
    """Per group: positives (outcome = 1), negatives (= 0), all rows and positives / all rows.

    ``names`` maps the roles ``positive``, ``negative``, ``total`` and ``rate`` to output column
    names; a role left out is not output. Rows with other or null outcomes count only in total.
    """
    out = df.groupBy(*keys).agg(
        F.count_if(F.col(outcome) == 1).alias("__pos"),
        F.count_if(F.col(outcome) == 0).alias("__neg"),
        F.count(F.lit(1)).alias("__all"),
        *extra,
    )
    exprs: list[Column] = [F.col(k) for k in keys]
    for role, src in (("positive", "__pos"), ("negative", "__neg"), ("total", "__all")):
        if role in names:
            exprs.append(F.col(src).alias(names[role]))
    extra_names = [c for c in out.columns if c not in set(keys) | {"__pos", "__neg", "__all"}]
    exprs += [F.col(c) for c in extra_names]
    if "rate" in names:
        exprs.append(ratio_half_up(F.col("__pos"), F.col("__all"), places).alias(names["rate"]))
    return out.select(*exprs)
