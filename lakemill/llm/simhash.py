"""Group near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakemill.llm import rows
from lakemill.llm.graph import components
from lakemill.llm.tokens import parts
from lakemill.session import fresh_dir

#: Fingerprints that are compared all with all at the bottom of a tree.
LEAF = 512
#: Fingerprints that the upper levels of the tree are planned on at most, 64 for each shard.
SAMPLE = 1 << 17


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half of their hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1:].tolist())], "<u8")
    for at in range(0, len(hashes), 1 << 15):
        total += np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (64 bits in a long): lower-case words (A-Z), joined ``shingle`` at a time
    by spaces, hashed with XXH64. A shorter text is one shingle; without words it is zero."""
    wrapped = rows.packed(docs, text)

    def work(batches):
        for batch in batches:
            for part in parts(batch):
                prints = np.fromiter((fingerprint(t, shingle) for t in part["text"].cast(pa.binary()).to_pylist()), np.uint64, len(part))
                yield pa.RecordBatch.from_arrays([part["row"], part["text"], pa.array(prints.view(np.int64))], ["row", "text", "fingerprint"])

    return rows.unpacked(wrapped.mapInArrow(work, StructType([*wrapped.schema, StructField("fingerprint", LongType())])), docs, text)


def distances(points: np.ndarray, centre: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ centre).astype(np.int64)


def split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and a radius that part the points well. Points within ``reach`` of the border
    must be on both sides, so the best split has the smaller larger side. None: no split helps."""
    best = None
    for centre in points[np.linspace(0, len(points) - 1, 5).astype(np.int64)]:
        counts = np.cumsum(np.bincount(distances(points, centre), minlength=66))
        for radius in range(reach, 65):
            inside, outside = counts[radius], len(points) - (counts[radius - reach] if radius >= reach else 0)
            if best is None or (max(inside, outside), inside + outside) < best[0]:
                best = (max(inside, outside), inside + outside), (centre, radius)
    return best[1] if best and best[0][0] < 0.95 * len(points) else None


def sides(points: np.ndarray, at: tuple[np.uint64, int], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points are within the radius, and which may link to one beyond it: by the triangle
    inequality those at more than radius - reach."""
    d = distances(points, at[0])
    return d <= at[1], d > at[1] - reach


def least_linked(points: np.ndarray, reach: int) -> np.ndarray:
    """Compare all with all, a block at a time: the first member of each point's linked group."""
    least = np.arange(len(points))
    while True:
        before = least.copy()
        for low in range(0, len(points), LEAF):
            near = np.bitwise_count(points[low:low + LEAF, None] ^ points) <= reach
            least[low:low + LEAF] = np.where(near, least, len(points)).min(1)
        least = least[least]
        if np.array_equal(least, before):
            return least


def linked(points: np.ndarray, reach: int) -> np.ndarray:
    """For distinct fingerprints, the position of a common member of each one's linked group."""
    root = np.arange(len(points))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    open_ = [np.arange(len(points))]
    while open_:
        part = open_.pop()
        at = split(points[part], reach) if len(part) > LEAF else None
        if at:
            open_ += [part[side] for side in sides(points[part], at, reach)]
            continue
        least = least_linked(points[part], reach)
        for i in np.flatnonzero(least != np.arange(len(part))):
            root[find(part[i])] = find(part[least[i]])
    return np.fromiter((find(i) for i in range(len(points))), np.int64, len(points))


def plant(sample: np.ndarray, reach: int, depth: int) -> list:
    """The upper levels of the vantage-point tree, which deal fingerprints to shards."""
    at = split(sample, reach) if depth and len(sample) > 16 else None
    return [at, *(plant(sample[side], reach, depth - 1) for side in sides(sample, at, reach))] if at else []


def group_near_duplicates(docs: DataFrame, shingle: int = 3, reach: int = 2, text: str = "text", doc_id: str = "doc_id",
                          shard_size: int = 50_000) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``: the smallest id that a document reaches over links
    between fingerprints that differ in at most ``reach`` bits, its own included.

    Documents without an id belong to a group like others, but never name it; a group of such
    documents alone has a null id. Texts without words have fingerprint zero and link by it. An
    empty table stays empty. The returned table holds no text.

    Equal fingerprints are one point, so copies cost nothing. A vantage-point tree, planned on a
    sample of SAMPLE points at most, deals the points to shards by Hamming distance; points near a
    border go to both sides, so every link is inside some shard. A shard goes on with a tree of its
    own and reports one link a point at most, enough to keep its groups together. Beyond a hundred
    million distinct fingerprints the shards grow, by 8 bytes a point, and not their number. An
    input column named like an added one gives way to it.
    """
    spark, docs = docs.sparkSession, docs.drop("component_id") if doc_id != "component_id" else docs
    path = fresh_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle, text).drop(text).write.parquet(path)
    known = spark.read.parquet(path)
    points = known.groupBy("fingerprint").agg(F.min(doc_id).alias("least"))
    count = points.count()
    shards = -(-count // shard_size)
    tree = []
    if shards > 1:
        share = min(1.0, min(SAMPLE, 64 * shards) / count)
        sample = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30))).select("fingerprint").toArrow()
        tree = plant(np.sort(sample["fingerprint"].to_numpy().view(np.uint64)), reach, int(shards - 1).bit_length() + 1)

    def deal(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            open_ = [(tree, 1, values)]
            while open_:
                node, shard, some = open_.pop()
                if node:
                    inner, outer = sides(some, node[0], reach)
                    open_ += [(node[1], 2 * shard, some[inner]), (node[2], 2 * shard + 1, some[outer])]
                elif len(some):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), shard)), pa.array(some.view(np.int64))], ["shard", "fingerprint"])

    def link(table):
        values = np.sort(table["fingerprint"].to_numpy().view(np.uint64))
        roots = values[linked(values, reach)]
        apart = roots != values
        return pa.table({"a": values[apart].view(np.int64), "b": roots[apart].view(np.int64)})

    links = points.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long").groupBy("shard").applyInArrow(link, "a long, b long")
    groups = components(links)
    named = points.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return known.join(named.select("fingerprint", "root").join(least, "root").drop("root"), "fingerprint").select(*known.columns, "component_id")
