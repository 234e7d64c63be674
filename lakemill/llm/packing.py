"""Pack tokenized documents into sequences of fixed length with hardly any padding."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lakemill.llm import rows
from lakemill.llm.tokens import parts, ragged, sums_between

#: Words of ASCII and accented Latin letters. Their lower-case and composed forms are plain, so they
#: can be split and encoded in bulk; the tokenizer itself takes the others.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įĴ-ňŊ-ž]+")
#: How the tokenizer splits such a word: contractions, letters, single digits, other characters.
PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-ž]+|[0-9]|[^\na-zß-ž0-9]+")


def bulk_encoding(path: str):
    """The byte-pair vocabulary of a tokenizer file with word ends, for pieces that end in a space.

    The space stands for the mark that the vocabulary puts on a word's last character. Base tokens
    come before merged ones and those in order of merging, so ids serve as merge ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(map(byte_of.get, token.removesuffix("</w>"))) + b" " * token.endswith("</w>"): i
             for token, i in vocabulary.items() if not token.startswith("<|")}
    return tiktoken.Encoding("words", pat_str=r"\n|[^ \n]+ ", mergeable_ranks=ranks, special_tokens={}), vocabulary[chr(256 + 10)]


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word of a batch once.

    For a lower-casing tokenizer that drops white space and joins nothing across it, like CLIP's: a
    text has the ids of its words, one after another. Texts that hold the string of a special token
    go to the tokenizer as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bulk, self.line_break = bulk_encoding(path)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        return np.fromiter((i for ids in known for i in ids), np.uint32), np.fromiter(map(len, known), np.int64, len(known))

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = PIECE.sub(r"\g<0> ", "\n".join(words).lower() + "\n") if words else ""
        ids = np.asarray(self.bulk.encode_to_numpy(text), np.uint32)
        breaks = np.flatnonzero(ids == self.line_break)
        return np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        numbers: dict[bytes, int] = {}
        found = [[t] if any(s in t for s in self.special) else t.lower().split() for t in texts]
        order = np.fromiter((numbers.setdefault(w, len(numbers)) for words in found for w in words), np.int64)
        words = [w.decode() for w in numbers]
        plain = np.array(["<|" not in w and PLAIN.fullmatch(w) is not None for w in words], bool)
        (a, a_sizes), (b, b_sizes) = self._encode_plain([w for w, p in zip(words, plain) if p]), self._encode_each([w for w, p in zip(words, plain) if not p])
        ids, lengths, first = np.concatenate([a, b]), np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        lengths[plain], lengths[~plain] = a_sizes, b_sizes
        first[plain], first[~plain] = np.cumsum(a_sizes) - a_sizes, len(a) + np.cumsum(b_sizes) - b_sizes
        return ids[ragged(first[order], lengths[order])], sums_between(lengths[order], np.cumsum([0, *map(len, found)]))


class Packer:
    """Best-fit packing with a fixed number of open windows.

    A piece goes into the open window that it fills best. When it fits in none, the fullest window
    takes as much of it as it has room for and is emitted; room for under ``min_piece`` ids is left
    as padding rather than filled with a splinter.
    """

    def __init__(self, length: int, windows: int, min_piece: int):
        self.length, self.min_piece = length, min_piece
        self.open: list[tuple[int, list]] = [(0, []) for _ in range(windows)]  # ids and pieces of each

    def add(self, doc: int, ids: np.ndarray):
        """Place a document; yields the sequences that it completes, as lists of (doc, start, ids)."""
        start = 0
        while start < len(ids):
            rest = len(ids) - start
            if rest >= self.length:
                yield [(doc, start, ids[start:start + self.length])]
                start += self.length
                continue
            fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + rest <= self.length]
            used, i = max(fits, default=max((w[0], i) for i, w in enumerate(self.open)))
            room = min(rest, self.length - used)
            if room == rest or room >= self.min_piece:
                self.open[i][1].append((doc, start, ids[start:start + room]))
                used, start = used + room, start + room
            if fits and used < self.length:
                self.open[i] = used, self.open[i][1]
            else:
                yield self.open[i][1]
                self.open[i] = 0, []

    def leftovers(self):
        """Merge what the open windows hold into full sequences; the last ids form sequences whose
        lengths are powers of two, which need no padding."""
        pieces = [p for _, window in self.open for p in window]
        total = sum(len(ids) for *_, ids in pieces)
        sizes = [self.length] * (total // self.length) + [1 << b for b in range(self.length.bit_length(), -1, -1) if total % self.length >> b & 1]
        pieces.reverse()
        for size in sizes:
            sequence = []
            while size:
                doc, start, ids = pieces.pop()
                sequence.append((doc, start, ids[:size]))
                if len(ids) > size:
                    pieces.append((doc, start + size, ids[size:]))
                size -= len(sequence[-1][2])
            yield sequence


def pack_texts(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, length: int = 4096, windows: int = 64,
               min_piece: int = 16, text: str = "text") -> DataFrame:
    """Tokenize every text and lay all ids, each followed by ``end_id``, into sequences.

    One row per piece of a document: ``start`` (its document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, and its place ``offset`` in sequence
    ``sequence_id``. Every id is in exactly one piece. Sequences have ``length`` ids (a power of
    two); some lack under ``min_piece``, and each partition's last ones have a power of two of ids.
    Null and empty texts have the end id alone. An empty table gives no pieces.

    ``tokenizer`` is the path of a tokenizer file that every executor has at that place; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. Packing happens inside partitions, so
    nothing is shuffled and a lost executor's partitions come out the same again.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wrapped = rows.packed(docs, text)
    names = ("start", "length", "doc_tokens", "sequence_id", "offset")

    def pack(batches):
        encoder, packer, carried = WordEncoder(path), Packer(length, windows, min_piece), {}
        sequence_id = TaskContext.get().partitionId() << 33
        number = 0

        def pieces(sequences):
            nonlocal sequence_id
            out, total = [], 0
            for sequence in sequences:
                offset = 0
                for doc, start, ids in sequence:
                    out.append((doc, start, ids, sequence_id, offset))
                    offset += len(ids)
                sequence_id, total = sequence_id + 1, total + offset
                if total > 1 << 20:
                    yield table(out)
                    out, total = [], 0
            if out:
                yield table(out)

        def table(out):
            held = [carried[doc] for doc, *_ in out]
            columns = [[x[1] for x in out], [len(x[2]) for x in out], [h[2] for h in held], [x[3] for x in out], [x[4] for x in out]]
            for (doc, start, ids, *_), h in zip(out, held):
                h[3] -= len(ids)
                if not h[3]:
                    del carried[doc]
            row = pa.concat_arrays([h[0].slice(h[1], 1) for h in held])
            return pa.RecordBatch.from_arrays([row, *[pa.array(c, pa.int64()) for c in columns], pa.array([x[2].astype("<u4").tobytes() for x in out], pa.binary())],
                                              ["row", *names, "ids"])

        def placed(part):
            nonlocal number
            ids, sizes = encoder.encode([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
            at = 0
            for i, size in enumerate(sizes.tolist()):
                carried[number] = [part["row"], i, size + 1, size + 1]
                yield from packer.add(number, np.append(ids[at:at + size], np.uint32(end_id)))
                at, number = at + size, number + 1

        for batch in batches:
            for part in parts(batch, size=4 << 20):
                yield from pieces(placed(part))
        yield from pieces(packer.leftovers())

    schema = StructType([wrapped.schema["row"], *[StructField(c, LongType()) for c in names], StructField("ids", BinaryType())])
    return rows.unpacked(wrapped.mapInArrow(pack, schema), docs.drop(text), text)
