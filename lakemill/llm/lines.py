"""Drop lines that many documents share: menus, licence notes, footers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakemill.llm import exchange, rows
from lakemill.llm.tokens import Texts, cut_out, mix, parts, span_hashes


class PerfectHash:
    """Minimal perfect hash: distinct 64-bit keys to the numbers 0 to n - 1, about 4 bits a key.

    Each level is a bit array in which a key owns its slot if no other key falls there; the rest
    go to the next level. A key's number is the count of owned slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        before = 0
        while len(keys):
            size = 2 * len(keys) + 64 & ~63
            slots = self._slots(keys, len(self.levels), size)
            owned = np.bincount(slots, minlength=size) == 1
            words = np.packbits(owned, bitorder="little").view("<u8")
            ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((size, words, np.concatenate([[0], ranks[:-1]]) + before))
            before += int(ranks[-1])
            keys = keys[~owned[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; a key that was not given at the start gets -1 or any number."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(self.levels):
            slots = self._slots(keys[open_], level, size)
            word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (ranks[slots >> 6] + below)[hit]
            open_ = open_[~hit]
        return out


class LineCounts:
    """One shard of the corpus's lines: a perfect hash into arrays of fingerprints and counts."""

    def __init__(self, keys: np.ndarray, docs: np.ndarray):
        distinct = np.unique(keys)
        self.index = PerfectHash(distinct)
        self.prints = np.empty(len(distinct), np.uint32)
        self.prints[self.index(distinct)] = distinct.astype(np.uint32)
        self.counts = np.bincount(self.index(keys), docs, len(distinct)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Documents that hold each line; 0 for a line that the shard does not know."""
        at = self.index(keys)
        if not len(self.counts):
            return np.zeros(len(keys), np.int64)
        return np.where((at >= 0) & (self.prints[at] == keys.astype(np.uint32)), self.counts[at], 0)


def line_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text (an empty text has one), then the text, start and end of every line."""
    breaks = np.flatnonzero(texts.data == 10)
    owner = np.searchsorted(texts.bounds, breaks, "right") - 1
    number = 1 + np.bincount(owner, minlength=len(texts))
    doc = np.repeat(np.arange(len(texts)), number)
    opens = np.zeros(len(doc), bool)
    opens[np.cumsum(number) - number] = True
    starts, ends = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
    starts[opens], starts[~opens] = texts.bounds[:-1], breaks + 1
    last = np.roll(opens, -1)
    ends[last], ends[~last] = texts.bounds[1:], breaks
    return number, doc, starts, ends


class Lines:
    """The lines of a chunk of texts and their keys: outer white space off, A-Z in lower case."""

    def __init__(self, table: pa.Table, min_chars: int):
        self.texts = texts = Texts(table["text"], lower=True)
        self.number, self.doc, self.starts, self.ends = line_spans(texts)
        texts.words()
        a, b = np.searchsorted(texts.starts, self.starts), np.searchsorted(texts.starts, self.ends)
        self.keyed = np.flatnonzero(b > a)
        starts, ends = texts.starts[a[self.keyed]], texts.ends[b[self.keyed] - 1]
        if min_chars > 1:
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            long = chars[ends] - chars[starts] >= min_chars
            self.keyed, starts, ends = self.keyed[long], starts[long], ends[long]
        self.keys = span_hashes(texts.data, starts, ends)

    def by_document(self) -> pa.Array:
        """The distinct keys of each text."""
        docs = self.doc[self.keyed]
        order = np.lexsort((self.keys, docs))
        keys, docs = self.keys[order], docs[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
        ends = np.cumsum(np.bincount(docs[new], minlength=len(self.texts)))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(keys[new].view(np.int64)))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text",
                      chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """Remove every line whose key is found in ``min_docs`` documents or more, in all of them.

    A line's key is the line without outer ASCII white space and with A-Z in lower case; keys
    under ``min_chars`` characters, so also blank lines, always stay. Rows count as documents of
    their own, also if they repeat an id. Adds ``n_lines`` (before) and ``n_dropped``; a null text
    counts as one empty line and comes back empty. An empty table gives an empty one.

    Lines are never joined with documents: each shard of the key space holds the counts of its
    lines in arrays behind a minimal perfect hash, and the documents' chunks probe the arrays. Keys
    are taken where the texts are read, so these are shuffled once, to meet the counts.
    """
    n = exchange.chunk_count(docs, text, chunk_bytes)
    chunks = rows.packed(docs, text, chunk=rows.spread_chunk(docs, n))

    def keys_of(batches):
        for batch in batches:
            for part in parts(batch, size=2 << 20):
                yield pa.RecordBatch.from_arrays([part["chunk"], Lines(part, min_chars).by_document()], ["chunk", "keys"])

    def ask(table):
        return np.unique(pc.list_flatten(table["keys"]).to_numpy().view(np.uint64), return_counts=True)

    def answer(keys, values, _):
        return LineCounts(keys, values)(keys), 0, 0

    def use(table, counts, _):
        lines = Lines(table, min_chars)
        drop = np.zeros(len(lines.doc), bool)
        if len(lines.keys):
            drop[lines.keyed] = counts[np.searchsorted(np.unique(lines.keys), lines.keys)] >= min_docs
        kept = np.flatnonzero(~drop)
        follows = np.zeros(len(kept), bool)
        follows[1:] = lines.doc[kept[1:]] == lines.doc[kept[:-1]]
        starts = lines.starts[kept] - follows  # with the line break before it
        return pa.table({"row": table["row"],
                         "text": cut_out(lines.texts.raw, starts, lines.ends[kept], lines.doc[kept], len(table)),
                         "n_lines": pa.array(lines.number, pa.int64()),
                         "n_dropped": pa.array(np.bincount(lines.doc, drop, len(table)).astype(np.int64))})

    keys = chunks.select("chunk", "text").mapInArrow(keys_of, "chunk int, keys array<long>")
    schema = StructType([chunks.schema["row"], StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return rows.unpacked(exchange.ask_all(chunks, n, ask, answer, use, schema, questions=keys), docs, text)
