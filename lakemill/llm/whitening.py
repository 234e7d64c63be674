"""Whiten embeddings: project them on the principal components and give each the variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, LongType, StructField, StructType

from lakemill.llm import rows
from lakemill.llm.spectral import components

#: Components with less than this part of the largest variance count as constant.
LEAST_VARIANCE = 1e-11
#: Partial sums that one task adds up in the first of two steps.
GROUPS = 64
#: Bytes of vectors that are computed with at a time.
BLOCK_BYTES = 8 << 20


def whole_vectors(vectors: DataFrame, column: str, scale: int, offset: int) -> DataFrame:
    """``row`` (the other columns) and ``x``, the entries as ``floor(scale * entry) + offset``.

    Leaves out vectors that are null, or hold a null or non-finite entry or one too large for a
    whole number, and vectors without entries or of another length than most have.
    """
    entries = rows.column(column).cast("array<double>")
    rest = [rows.column(c) for c in vectors.columns if c != column]
    wrapped = vectors.select((F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("row"), entries.alias("entries"))
    limit = float(1 << 40)
    good = wrapped.where(F.col("entries").isNotNull() & (F.size("entries") > 0)
                         & F.forall("entries", lambda c: F.coalesce(F.abs(c) < limit, F.lit(False))))
    usual = good.groupBy(F.size("entries").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return good.select("row", F.lit(None).cast("array<bigint>").alias("x")).where(F.lit(False))
    whole = F.transform("entries", lambda c: F.floor(c * scale).cast("long") + offset)
    return good.where(F.size("entries") == usual.length).select("row", whole.alias("x"))


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows of bounded size, each with its vectors as the rows of a matrix."""
    length = len(batch["x"][0]) if len(batch) else 1
    step = max(1, BLOCK_BYTES // (8 * length))
    for at in range(0, len(batch), step):
        part = batch.slice(at, step)
        yield part, pc.list_flatten(part["x"]).to_numpy(zero_copy_only=False).reshape(-1, length)


def summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum of ``partial``, a matrix of fixed size and type, over all vectors.

    Every task adds up its own vectors. The tasks' sums meet line by line and in two steps, so no
    task holds more than a part of them, and what comes back is one matrix however many vectors
    there are. Sums are added in a fixed order.
    """
    def own(batches):
        total = None
        for batch in batches:
            for _, x in blocks(batch):
                total = partial(x) if total is None else total + partial(x)
        if total is not None:
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"line": list(range(len(total))), "part": [task] * len(total), "sums": [line.tobytes() for line in total]})

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        total = np.sum([np.frombuffer(line.as_buffer(), kind) for line in table["sums"]], axis=0)
        return pa.table({"line": table["line"][:1], "part": pa.array([table["part"][0].as_py() % GROUPS]), "sums": [total.tobytes()]})

    schema = "line long, part long, sums binary"
    sums = vectors.select("x").mapInArrow(own, schema)
    sums = sums.groupBy("line", F.col("part") % GROUPS).applyInArrow(add, schema).groupBy("line").applyInArrow(add, schema)
    return np.stack([np.frombuffer(r.sums, kind) for r in sums.orderBy("line").collect()])


class Centre:
    """The exact mean of whole-number vectors: ``floor`` plus ``rest`` / ``n`` in each dimension."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, (self.floor, self.rest) = n, np.divmod(sums, n)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Distances from the mean."""
        return (x - self.floor) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int]:
        """Squared length of ``n`` times each distance, exact at any size."""
        apart = x - self.floor
        largest = self.n * (int(np.abs(apart).max()) + 1)
        if largest ** 2 * apart.shape[1] >= 1 << 63:
            apart = apart.astype(object)
        return ((self.n * apart - self.rest) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, column: str = "embedding", most: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Replace embeddings by their first ``most`` principal components, each with variance one.

    Works on the entries as whole numbers, ``floor(scale * entry) + offset``, so counts and sums
    are exact. Adds ``whitened`` and ``explained`` (each component's share of the whole variance),
    both by falling variance; ``n``, the number of vectors fitted; ``deviation``, the squared
    length of ``n`` times the vector's distance from the mean, exact; and ``identity_error``, the
    largest entry by which the covariance of the result differs from the identity.

    All vectors are fitted. Those that are null or hold a null or non-finite entry are left out,
    also those with an entry of 2**40 or more, without entries, or of another length than most
    have. Components that hardly vary (see LEAST_VARIANCE) are left out, so equal vectors get empty
    arrays. Repeated rows count each time. Without any vectors left the result is empty.

    The covariance is summed up by Spark; only its matrix, whose size is that of one vector
    squared, is split into components in one place and sent to the tasks.
    """
    clean = whole_vectors(vectors, column, scale, offset)
    own = [StructField("whitened", ArrayType(DoubleType())), StructField("explained", ArrayType(DoubleType())), StructField("n", LongType()),
           StructField("deviation", DecimalType(38, 0)), StructField("identity_error", DoubleType())]
    schema = StructType([clean.schema["row"], *own])
    kept = [c for c in vectors.columns if c != column and c not in schema.fieldNames()[1:]]
    n = clean.count()
    if not n:
        return clean.mapInArrow(lambda batches: iter(()), schema).select(*[F.col(f"row.`{c}`") for c in kept], *schema.fieldNames()[1:])

    centre = Centre(n, summed(clean, lambda x: x.sum(0, keepdims=True), np.int64)[0])
    covariance = summed(clean, lambda x: centre(x).T @ centre(x)) / n
    values, axes = components(covariance)
    kept_values = values[values > LEAST_VARIANCE * values[0]][:most]
    projection = axes[:, :len(kept_values)] / np.sqrt(kept_values)
    explained = kept_values / max(np.trace(covariance), np.finfo(float).tiny)
    error = 0.0
    if len(kept_values):
        check = summed(clean, lambda x: (centre(x) @ projection).T @ (centre(x) @ projection)) / n
        error = float(np.abs(check - np.eye(len(check))).max())

    def project(batches):
        for batch in batches:
            for part, x in blocks(batch):
                size = len(part)
                flat = [pa.array((centre(x) @ projection).ravel()), pa.array(np.tile(explained, size))]
                ends = pa.array(np.arange(size + 1) * len(explained), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["row"], *[pa.ListArray.from_arrays(ends, f) for f in flat], pa.array([n] * size, pa.int64()),
                     pa.array([Decimal(d) for d in centre.deviation(x)], pa.decimal128(38, 0)), pa.array([error] * size)], schema.fieldNames())

    return clean.mapInArrow(project, schema).select(*[F.col(f"row.`{c}`") for c in kept], *schema.fieldNames()[1:])
