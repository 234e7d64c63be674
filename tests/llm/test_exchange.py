from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import LongType, StructField, StructType

from lakemill.llm import exchange
from lakemill.llm.tokens import mix

SCHEMA = StructType([StructField(c, LongType()) for c in ("id", "holders", "earliest", "keys", "chunks")])


def hashed(values):
    return mix(np.array(values, np.uint64))


def ask(table):
    keys, counts = np.unique(hashed(table["key"].to_pylist()), return_counts=True)
    return keys, counts.astype(np.uint64)


def answer(keys, counts, chunks):
    """Rows that hold each key and, in the upper half, the first chunk that does."""
    distinct, place = np.unique(keys, return_inverse=True)
    first = np.full(len(distinct), 1 << 30)
    np.minimum.at(first, place, chunks)
    total = np.bincount(place, counts.astype(float), len(distinct)).astype(np.uint64)
    return total[place] + (first[place].astype(np.uint64) << np.uint64(32)), len(distinct), counts.sum()


def use(table, answers, totals):
    keys = hashed(table["key"].to_pylist())
    found = answers[np.searchsorted(np.unique(keys), keys)]
    return pa.table({"id": table["id"], "holders": (found & np.uint64((1 << 32) - 1)).astype(np.int64), "earliest": (found >> np.uint64(32)).astype(np.int64),
                     "keys": pa.array([totals[0]] * len(table)), "chunks": pa.array([totals[1]] * len(table))})


@pytest.mark.parametrize("n,fan_out", [(1, 4), (7, 8), (8, 8), (9, 8), (23, 4), (23, 1), (12, 5)])
def test_every_chunk_is_answered_with_and_without_relays(spark, n, fan_out):
    rows = [(i, i * i % 37, i * 7 % n) for i in range(200) if i * 7 % n != 3]  # one chunk has no rows
    table = spark.createDataFrame(rows, "id long, key long, chunk int").repartition(3)
    got = exchange.ask_all(table, n, ask, answer, use, SCHEMA, fan_out).collect()
    holders = Counter(k for _, k, _ in rows)
    first = {k: min(c for _, other, c in rows if other == k) for k in holders}
    assert sorted(map(tuple, got)) == [(i, holders[k], first[k], len(holders), len(rows)) for i, k, _ in rows]


def test_messages_grow_with_the_chunks(spark):
    def sent(n):
        table = spark.createDataFrame([(i, i, i) for i in range(n)], "id long, key long, chunk int")
        routes = exchange.Routes(n, 8)
        return n * routes.groups + routes.ask(table, ask).count()  # to the relays and to the shards

    assert sent(128) <= 8 * sent(32)


def test_packed_numbers():
    for values in ([], [0, 0], [5, 0, 300], [(1 << 64) - 1, 1]):
        assert exchange.unpack(exchange.pack(np.array(values, np.uint64)), len(values)).tolist() == values
