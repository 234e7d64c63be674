"""Questions about order in time: runs without long gaps, how much goes on at once, and what
earlier periods held.

Rows are first combined into short periods, partially on every task. Windows then see one row per
period, so their size follows the calendar and not the number of rows, and a key with a third of
all rows costs no more than the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_runs(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int, sums: Mapping[str, Column],
               maxima: Mapping[str, Column] | None = None, start: str = "start", end: str = "end", distinct: bool = False) -> DataFrame:
    """One row per run: rows of a key, in order of ``ts``, that follow each other by at most
    ``gap_seconds``. Gives the times of its first and last row, and ``sums`` and ``maxima`` over it.

    Rows may come in any order and however late. Rows without a time are left out; null keys are
    keys of their own. Rows within one period of the gap's length always belong together, so each
    key enters the window with at most one row per period.

    With ``distinct``, rows that are equal in all columns count once. They have their key and period
    in common, so the shuffle that brings these together serves for both.
    """
    maxima = maxima or {}
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(ts)
    timed = df.where(F.col(ts).isNotNull()).withColumn("__period", micros - F.pmod(micros, F.lit(gap)))
    if distinct:
        timed = timed.repartition(*keys, "__period").distinct()
    periods = timed.groupBy(*keys, "__period").agg(
        F.min(ts).alias("__first"), F.max(ts).alias("__last"),
        *[F.sum(c).alias(n) for n, c in sums.items()], *[F.max(c).alias(n) for n, c in maxima.items()])
    in_time = Window.partitionBy(*keys).orderBy("__period")
    apart = F.unix_micros("__first") - F.unix_micros(F.lag("__last").over(in_time)) > gap
    runs = periods.withColumn("__new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("__run", F.sum("__new").over(in_time))
    return runs.groupBy(*keys, "__run").agg(
        F.min("__first").alias(start), F.max("__last").alias(end),
        *[F.sum(n).alias(n) for n in sums], *[F.max(n).alias(n) for n in maxima]).drop("__run")


def peak_concurrency(df: DataFrame, start: str, end: str, name: str = "peak") -> DataFrame:
    """The largest number of rows under way at one moment of each hour, and the first such moment.

    A row is under way from ``start``, included, to ``end``, excluded; rows that don't end after
    they start, or lack a time, never are. Returns ``hour_start``, ``<name>`` and ``peak_time`` for
    each hour with anything under way, also if nothing started or ended in it.

    Starts and ends become changes of the running number, summed per moment. Only the hours' totals
    are added up over the whole time, one row for each hour with a change; every hour then sweeps
    over its own moments, beginning with the number carried into it.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("ts"), F.lit(1).alias("change")), F.struct(F.col(end).alias("ts"), F.lit(-1).alias("change"))))
    moments = (df.where(F.col(end) > F.col(start)).select(change.alias("__c")).groupBy(F.col("__c.ts").alias("ts"))
               .agg(F.sum("__c.change").alias("change")).withColumn("hour_start", F.date_trunc("hour", "ts")))

    by_hour = Window.orderBy("hour_start")
    hours = moments.groupBy("hour_start").agg(F.sum("change").alias("change")).select(
        "hour_start", F.lead("hour_start").over(by_hour).alias("following"),
        F.sum("change").over(by_hour).alias("after"), (F.sum("change").over(by_hour) - F.col("change")).alias("before"))
    hour = F.expr("interval 1 hour")
    idle = hours.where((F.col("after") > 0) & (F.col("following") > F.col("hour_start") + hour)).select(
        F.explode(F.sequence(F.col("hour_start") + hour, F.col("following") - hour, hour)).alias("hour_start"), F.col("after").alias("change"))
    carried = hours.select("hour_start", F.col("before").alias("change")).unionByName(idle).withColumn("ts", F.col("hour_start"))

    # rows at the same moment count together
    so_far = F.sum("change").over(Window.partitionBy("hour_start").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = moments.unionByName(carried).withColumn("running", so_far)
    best = running.groupBy("hour_start").agg(F.min(F.struct((-F.col("running")).alias("down"), "ts")).alias("best"))
    return best.where("best.down < 0").select("hour_start", (-F.col("best.down")).alias(name), F.col("best.ts").alias("peak_time"))


def look_back(df: DataFrame, keys: Sequence[str], period: Column, values: Mapping[str, tuple[str, int, int]]) -> DataFrame:
    """Add sums over earlier periods of the same key: ``{name: (column, nearest, furthest)}``.

    ``period`` numbers the periods (days, months) without gaps; ``df`` has one row per key and
    period at most. (column, 0, 6) sums a week that ends with the row's own day, (column, 7, 7)
    takes the value of a week earlier. Periods without a row or value add nothing; a sum without
    any values is null. Rows without a period are left out.

    Each row is sent to the periods that look back on it and one grouping brings them together,
    with neither a self-join nor a window.
    """
    distances = sorted({0} | {d for _, near, far in values.values() for d in range(near, far + 1)})
    sent = (df.select("*", period.alias("__period")).where(F.col("__period").isNotNull())
            .withColumn("__back", F.explode(F.array(*[F.lit(d) for d in distances]))))
    back = F.col("__back")
    rest = [c for c in df.columns if c not in keys]
    own = F.first(F.when(back == 0, F.struct(*rest)), ignorenulls=True)
    met = sent.groupBy(*keys, (F.col("__period") + back).alias("__period")).agg(
        own.alias("__own"), *[F.sum(F.when(back.between(near, far), F.col(column))).alias(name) for name, (column, near, far) in values.items()])
    return met.where(F.col("__own").isNotNull()).select(
        *[F.col(c) if c in keys else F.col(f"__own.{c}").alias(c) for c in df.columns], *values)
