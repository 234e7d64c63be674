"""Words, lines and 64-bit hashes of many texts at once, as numpy arrays over an Arrow column.

Words are runs of bytes other than the six ASCII white-space characters. All functions look at
whole texts; null texts count as empty ones. Span hashes are polynomials over the bytes, taken
from running sums, so every word, line or window costs a few operations whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Separators for words of letters and digits only; characters beyond ASCII count as letters.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, which bounds the working memory.
SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for k, x in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans come in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = int(starts[i])
        j = int(np.searchsorted(ends, first + SLICE, "right"))
        if j > i:
            out[i:j] = window_hashes(BYTE[data[first:int(ends[j - 1])]], starts[i:j] - first, ends[i:j] - first)
        else:  # one span longer than a slice, summed piece by piece
            j, total, end = i + 1, 0, int(ends[i])
            for at in range(first, end, SLICE):
                piece = BYTE[data[at:min(at + SLICE, end)]]
                total += int((piece * powers(len(piece))[0]).sum(dtype=np.uint64)) * pow(BASE, at - first, 1 << 64)
            out[i:j] = mix(np.array([(total + end - first) % (1 << 64)], np.uint64))
        i = j
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given runs, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()), dtype=np.int64)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty runs give zero."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def string_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow text column over UTF-8 bytes that lie one text after another."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return column.cast(pa.string())


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """For each text, its spans of ``data`` one after another; ``owner`` is the text of each span."""
    steps = np.zeros(len(data) + 1, np.int8)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    kept = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
    return string_array(data[kept], np.bincount(owner, ends - starts, texts).astype(np.int64))


class Texts:
    """The bytes of a text column: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
            if isinstance(column, pa.ChunkedArray):
                column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
        self.column, self.bounds = column, bounds - bounds[0]
        self.raw, self.data = raw, LOWER[raw] if lower else raw

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, separators: np.ndarray = SPACE) -> None:
        """Find the words: ``starts``, ``ends``, and ``first[i]``, the first word of text i."""
        n = len(self.data)
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        full = np.zeros(n + 2, bool)
        full[1:-1] = ~separators[self.data]
        self.starts = np.flatnonzero(full[1:-1] & (~full[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(full[1:-1] & (~full[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def parts(batch, column: str = "text", size: int = 8 << 20):
    """Cut an Arrow batch or table into runs of rows with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False) if len(batch) else np.empty(0)
    at, sums = 0, np.cumsum(lengths)
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end
