"""Stored quantile sketches: each batch of rows is summed up once, and quantiles of all batches come
from merging the small sketches instead of reading old rows again."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a sketch, about 100 KB when full. Ranks are then off by about 0.1 % of all values.
SKETCH_SIZE = 4000
#: Rank error assumed of a sketch, with room to spare.
SKETCH_ERROR = 0.003


def quantile_sketch(column: str) -> Column:
    """Aggregate: a mergeable sketch of the column's values; nulls are ignored."""
    return F.kll_sketch_agg_double(F.col(column).cast("double"), F.lit(SKETCH_SIZE))


def merged_quantiles(sketches: DataFrame, probs: Sequence[float], column: str = "sketch") -> list[float] | None:
    """Quantiles over the values of all sketches, exact while these are few; None without values."""
    merged = sketches.agg(F.kll_merge_agg_double(column, F.lit(SKETCH_SIZE)).alias("s"))
    known = F.kll_sketch_get_n_double("s") > 0
    row = merged.select(F.when(known, F.kll_sketch_get_quantile_double("s", F.array(*[F.lit(float(p)) for p in probs]))).alias("q")).first()
    return row.q


def quantiles_hold(sketches: DataFrame, values: Sequence[float], probs: Sequence[float], rel_error: float, column: str = "sketch") -> bool:
    """Whether each of ``values`` still has a rank within ``rel_error`` of its place in ``probs``,
    also if the sketch errs. A value that is a quantile of the sketches right now always does."""
    now = merged_quantiles(sketches, probs, column)
    if now is None:
        return False
    merged = sketches.agg(F.kll_merge_agg_double(column, F.lit(SKETCH_SIZE)).alias("s"))
    rank = lambda v: F.kll_sketch_get_rank_double("s", F.lit(float(v)))
    row = merged.select(F.kll_sketch_get_n_double("s").alias("n"), F.array(*[rank(v) for v in values]).alias("last"),
                        F.array(*[rank(math.nextafter(v, -math.inf)) for v in values]).alias("before")).first()
    room = rel_error - SKETCH_ERROR
    return all(v == q or (last >= p - room and before + 1 / row.n <= p + room)
               for v, q, p, last, before in zip(values, now, probs, row.last, row.before))
