"""Ask the whole corpus about keys that only hashing can bring together.

Texts are dealt into chunks of bounded size. Each chunk asks once for each distinct key that it
holds (an n-gram, a window of words, a line), in packed messages to the shards of the key space. A
shard sees all messages about its keys, counts, and answers each message in the order of its keys.
So no key is ever sent more than once per chunk, however often it occurs, no task holds more than
one chunk or one shard, and nothing is broadcast or brought to the driver. All steps are shuffles of
written rows, so lost executors cost only the tasks they ran.

There are as many shards as chunks. Up to ``FAN_OUT`` of them, a chunk writes to each shard. In a
larger corpus shards form groups of that size, and chunks as many bands as keep a relay's load at
that of one chunk: a chunk writes to each group, the relay of a group and a band merges its messages
and writes to each shard of the group, and answers come back the same way. C chunks then send
C * (C / FAN_OUT + FAN_OUT) messages instead of C * C.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text in a chunk.
CHUNK_BYTES = 8 << 20
#: Shards that one task writes to.
FAN_OUT = 4096


def chunk_count(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> int:
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // chunk_bytes))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: one plane for each byte that any of them needs, lowest first."""
    values = np.ascontiguousarray(values, "<u8")
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(blob: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(-1, n) if n and len(blob) else np.empty((0, n), np.uint8)
    out = np.zeros((n, 8), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.reshape(-1).view("<u8")


MESSAGE = "target int, band int, n long, first long, keys binary, sender binary, numbers binary"


def _written(targets: range, band: int, edges: np.ndarray, keys: np.ndarray, sender: np.ndarray, values: np.ndarray) -> pa.Table:
    """A message to each target with the sorted keys between its edges."""
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    spans = list(zip(cuts, cuts[1:]))
    return pa.table({"target": pa.array(targets, pa.int32()), "band": pa.array([band] * len(spans), pa.int32()),
                     "n": pa.array([b - a for a, b in spans], pa.int64()),
                     "first": pa.array([(int(keys[a]) if b > a else 0) - (1 << 63) for a, b in spans], pa.int64()),
                     "keys": pa.array([pack(np.diff(keys[a:b], prepend=keys[a:a + 1])) for a, b in spans], pa.binary()),
                     "sender": pa.array([pack(sender[a:b]) for a, b in spans], pa.binary()),
                     "numbers": pa.array([pack(values[a:b]) for a, b in spans], pa.binary())})


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Keys, senders and values of all messages, laid end to end, and the sizes of the messages."""
    sizes = table["n"].to_pylist()
    keys, sender, values = (np.empty(sum(sizes), np.uint64) for _ in range(3))
    at = 0
    for size, first, k, s, v in zip(sizes, table["first"], table["keys"], table["sender"], table["numbers"]):
        if size:
            steps = unpack(k.as_buffer(), size)
            steps[0] = first.as_py() + (1 << 63)
            np.cumsum(steps, out=keys[at:at + size])
            sender[at:at + size], values[at:at + size] = unpack(s.as_buffer(), size), unpack(v.as_buffer(), size)
        at += size
    return keys, sender, values, sizes


class Routes:
    """How messages get from ``n`` chunks to ``n`` shards and back."""

    def __init__(self, n: int, fan_out: int):
        self.n, self.fan_out = n, fan_out
        self.groups = -(-n // fan_out)
        self.starts = np.array([s * (1 << 64) // n for s in range(n)], np.uint64)  # lowest key of each shard

    def ask(self, docs: DataFrame, ask: Callable) -> DataFrame:
        """Messages as they reach the shards. With relays, ``band`` tells those of one shard apart and
        ``sender`` the chunks of the band; without, ``band`` is the chunk."""
        n, groups, fan_out, starts = self.n, self.groups, self.fan_out, self.starts

        def write(table: pa.Table) -> pa.Table:
            keys, values = ask(table)
            chunk = table["chunk"][0].as_py()
            if groups == 1:
                return _written(range(n), chunk, starts[1:], keys, np.zeros(len(keys)), values)
            return _written(range(groups), chunk // groups, starts[fan_out::fan_out], keys, np.full(len(keys), chunk % groups), values)

        def relay(table: pa.Table) -> pa.Table:
            keys, sender, values, _ = _read(table)
            order = np.lexsort((sender, keys))
            group, band = table["target"][0].as_py(), table["band"][0].as_py()
            shards = range(group * fan_out, min(n, (group + 1) * fan_out))
            return _written(shards, band, starts[shards.start + 1:shards.stop], keys[order], sender[order], values[order])

        written = docs.groupBy("chunk").applyInArrow(write, MESSAGE)
        return written if groups == 1 else written.groupBy("target", "band").applyInArrow(relay, MESSAGE)

    def answer(self, asked: DataFrame, answer: Callable) -> DataFrame:
        """Answers as they reach the chunks: ``chunk``, ``source`` (their order), ``n``, the totals and
        ``numbers``."""
        n, groups, fan_out = self.n, self.groups, self.fan_out

        def count(table: pa.Table) -> pa.Table:
            keys, sender, values, sizes = _read(table)
            told, total, other = answer(keys, values, np.repeat(table["band"].to_numpy(), sizes) * groups + sender.astype(np.int64))
            bounds = np.cumsum([0, *sizes])
            return pa.table({"band": table["band"], "source": table["target"], "n": table["n"],
                             "total": pa.array([int(total)] * len(sizes), pa.int64()), "other": pa.array([int(other)] * len(sizes), pa.int64()),
                             "sender": table["sender"], "numbers": pa.array([pack(told[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())})

        def give_back(table: pa.Table) -> pa.Table:
            table = table.sort_by("source")
            sizes = table["n"].to_pylist()
            both = [np.concatenate([unpack(blob.as_buffer(), size) for size, blob in zip(sizes, table[c])]) for c in ("sender", "numbers")]
            order = np.argsort(both[0], kind="stable")
            band, group = table["band"][0].as_py(), table["source"][0].as_py() // fan_out
            chunks = range(band * groups, min(n, (band + 1) * groups))
            cuts = np.searchsorted(both[0][order], np.arange(len(chunks) + 1)).tolist()
            same = lambda value: pa.array([value] * len(chunks), pa.int64())
            return pa.table({"chunk": pa.array(chunks, pa.int32()), "source": pa.array([group] * len(chunks), pa.int32()),
                             "n": pa.array(np.diff(cuts), pa.int64()), "total": same(sum(table["total"].to_pylist())), "other": same(sum(table["other"].to_pylist())),
                             "numbers": pa.array([pack(both[1][order[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

        told = asked.groupBy("target").applyInArrow(count, "band int, source int, n long, total long, other long, sender binary, numbers binary")
        if groups == 1:
            return told.withColumnRenamed("band", "chunk").drop("sender")
        return told.groupBy("band", F.floor(F.col("source") / fan_out)).applyInArrow(give_back, "chunk int, source int, n long, total long, other long, numbers binary")


def ask_all(docs: DataFrame, n: int, ask: Callable, answer: Callable, use: Callable, schema: StructType, fan_out: int | None = None,
            questions: DataFrame | None = None) -> DataFrame:
    """Run the three steps over ``docs``, which has an int column ``chunk`` from 0 to ``n`` - 1.

    ``ask(table)`` gives the sorted distinct 64-bit keys of a chunk and a number for each.
    ``answer(keys, values, chunks)`` gets all messages to a shard, laid end to end, and gives a
    number for each key, and two totals that every chunk gets from every shard.
    ``use(table, answers, totals)`` gets the numbers in the order of the keys asked, and the sums
    of the totals over all shards, and gives the result rows as an Arrow table.

    ``ask`` reads the rows of ``questions``, if given, instead of those of ``docs``: a narrower table
    with the same chunks, so that the texts are shuffled for the last step only.
    """
    routes = Routes(n, fan_out or FAN_OUT)
    nothing = to_arrow_schema(schema).empty_table()

    def uses(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):  # a chunk that got no texts
            return nothing
        told = told.sort_by("source")
        numbers = [unpack(v.as_buffer(), size) for size, v in zip(told["n"].to_pylist(), told["numbers"])]
        return use(table, np.concatenate(numbers), (sum(told["total"].to_pylist()), sum(told["other"].to_pylist())))

    told = routes.answer(routes.ask(docs if questions is None else questions, ask), answer)
    return docs.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(uses, schema)
