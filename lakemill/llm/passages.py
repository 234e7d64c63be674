"""Remove passages that an earlier document already holds, word for word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakemill.llm import exchange, rows
from lakemill.llm.tokens import Texts, cut_out, window_hashes

LAST = (1 << 64) - 1


class Windows:
    """Rolling hashes of every run of ``width`` words of a chunk of texts."""

    def __init__(self, table: pa.Table, width: int):
        self.texts = texts = Texts(table["text"])
        texts.words()
        self.doc = np.repeat(np.arange(len(texts)), np.diff(texts.first))
        whole = np.arange(max(0, len(self.doc) - width + 1))
        self.at = whole[self.doc[whole] == self.doc[whole + width - 1]] if len(whole) else whole
        self.keys = window_hashes(texts.word_hashes(), self.at, self.at + width)

    def earliest(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes in order, the lowest rank of a text that holds each, and where each
        window's hash is among them."""
        keys, place = np.unique(self.keys, return_inverse=True)
        return keys, lowest(rank[self.doc[self.at]], place, len(keys)), place


def lowest(values: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
    first = np.full(n, LAST, np.uint64)
    np.minimum.at(first, place, values)
    return first


def drop_repeated_passages(docs: DataFrame, width: int = 50, text: str = "text", doc_id: str = "doc_id",
                           chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """Remove the words of every window of ``width`` words that also starts in a document with a
    smaller id. Windows are judged on the texts as they came in.

    The rest of a text is its kept words with one space between them. Adds ``n_words``,
    ``n_removed`` and ``removed``, the maximal removed intervals as [first word, end) pairs.
    Ids are whole numbers. Documents with equal ids don't affect each other; those without an id
    come after all others. Null and empty texts have no words. An empty table gives an empty one.

    Windows are compared by 64-bit Rabin-Karp hashes. A chunk tells each shard the smallest id that
    it has for a window, counted from the smallest of all, and learns whether another chunk has a
    smaller one. So texts lie in any chunk, whatever their ids.
    """
    n = exchange.chunk_count(docs, text, chunk_bytes)
    ids = rows.column(doc_id).cast("long")
    low, high = docs.agg(F.min(ids), F.max(ids)).first()
    base, unnamed = np.uint64((low or 0) % (1 << 64)), np.uint64(min((high or 0) - (low or 0) + 1, LAST))
    chunks = rows.packed(docs, text, rank=ids, chunk=rows.spread_chunk(docs, n))

    def ranks(table):
        known = pc.fill_null(table["rank"], 0).to_numpy().astype(np.int64).view(np.uint64) - base
        return np.where(table["rank"].is_null().to_numpy(), unnamed, known)

    def ask(table):
        return Windows(table, width).earliest(ranks(table))[:2]

    def answer(keys, values, _):
        distinct, place = np.unique(keys, return_inverse=True)
        return (lowest(values, place, len(distinct))[place] < values).astype(np.uint64), 0, 0

    def use(table, earlier, _):
        windows, rank = Windows(table, width), ranks(table)
        _, first, place = windows.earliest(rank)
        rank = rank[windows.doc[windows.at]]
        copies = windows.at[(earlier[place] > 0) | (first[place] < rank)]
        covered = np.zeros(len(windows.doc) + 1, np.int64)
        np.add.at(covered, copies, 1)
        np.add.at(covered, copies + width, -1)
        gone = np.cumsum(covered[:-1]) > 0
        texts, doc = windows.texts, windows.doc
        kept = np.flatnonzero(~gone)
        joined = np.zeros(len(kept), bool)
        joined[:-1] = doc[kept[1:]] == doc[kept[:-1]]
        data = texts.raw.copy()
        data[texts.ends[kept[joined]]] = 32
        # maximal intervals: a removed word that follows a kept one or another text opens one
        edge = np.ones(len(gone) + 1, bool)
        edge[1:-1] = doc[1:] != doc[:-1]
        before, after = np.concatenate([[False], gone[:-1]]), np.concatenate([gone[1:], [False]])
        opens, closes = np.flatnonzero(gone & (~before | edge[:-1])), np.flatnonzero(gone & (~after | edge[1:])) + 1
        base = texts.first[doc[opens]]
        pairs = pa.FixedSizeListArray.from_arrays(pa.array(np.stack([opens - base, closes - base], 1).reshape(-1)), 2).cast(pa.list_(pa.int64()))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[opens], minlength=len(table)))]).astype(np.int32)
        return pa.table({"row": table["row"],
                         "text": cut_out(data, texts.starts[kept], texts.ends[kept] + joined, doc[kept], len(table)),
                         "n_words": pa.array(np.diff(texts.first), pa.int64()),
                         "n_removed": pa.array(np.bincount(doc, gone, len(table)).astype(np.int64)),
                         "removed": pa.ListArray.from_arrays(pa.array(offsets), pairs)})

    schema = StructType([chunks.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("removed", ArrayType(ArrayType(LongType())))])
    return rows.unpacked(exchange.ask_all(chunks, n, ask, answer, use, schema), docs, text)
