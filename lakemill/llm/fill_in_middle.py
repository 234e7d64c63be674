"""Rearrange texts so that a model learns to fill in a missing middle, and undo it.

All texts of a batch are moved at once: a text's cuts say how far each of its three parts moves,
a running sum over these shifts gives every byte its place, and one numpy scatter writes the
batch. Restoring is the same walk with a gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakemill.llm import rows
from lakemill.llm.tokens import SLICE, SPACE, Texts, parts, string_array

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
MARK = 3
BATCH_BYTES = 4 << 20


def moves(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where the bytes 0 to ``size`` - 1 go when every run from one start to the next moves by its
    shift, a slice of bytes at a time. Starts are in order; of equal ones the last counts."""
    steps, moved = np.diff(shifts, prepend=0), 0
    for at in range(0, size, SLICE):
        end = min(at + SLICE, size)
        a, b = np.searchsorted(starts, (at, end))
        shift = np.zeros(end - at, np.int64)
        np.add.at(shift, starts[a:b] - at, steps[a:b])
        shift[0] += moved
        np.cumsum(shift, out=shift)
        moved = shift[-1]
        yield slice(at, end), shift + np.arange(at, end)


def token_cuts(texts: Texts, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, and the bytes before which its middle and its suffix start.

    A token is a word with the white space before it; white space at the end is one of its own.
    """
    texts.words()
    words, begin, end = np.diff(texts.first), texts.bounds[:-1], texts.bounds[1:]
    tail = np.zeros(len(texts), np.int64)
    filled = end > begin
    tail[filled] = SPACE[texts.data[end[filled] - 1]]
    n = words + tail
    ends = np.append(texts.ends, 0)

    def after(units: np.ndarray) -> np.ndarray:
        return np.where(units == 0, begin, np.where(units > words, end, ends[texts.first[:-1] + units - 1]))

    low, high = np.sort(draws[:2] % (n + 1), axis=0)
    return n, after(low), after(high)


def characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Code points of each span of UTF-8 bytes."""
    leads = (data & 0xC0) != 0x80
    return [int(np.count_nonzero(leads[a:b])) for a, b in zip(starts.tolist(), ends.tolist())]


def rearranged(texts: Texts, draws: np.ndarray, percent: int, suffix_first: int) -> list[pa.Array]:
    """Output text, tokens, form, and characters of prefix and middle for each text."""
    n, middle, suffix = token_cuts(texts, draws)
    begin, end = texts.bounds[:-1], texts.bounds[1:]
    marked = np.zeros(len(texts), bool)
    for mark in MARKS:
        marked |= pc.match_substring(texts.column, mark).to_numpy(zero_copy_only=False)
    plain = marked | (end == begin) | (draws[2] % 100 >= percent)
    spm = ~plain & (draws[3] % 100 < suffix_first)

    lengths = end - begin + np.where(plain, 0, 3 * MARK)
    base = np.cumsum(lengths) - lengths
    before, after = middle - begin, end - suffix  # bytes of prefix and suffix
    prefix_at = base + np.where(spm, after + 2 * MARK, MARK)
    suffix_at = base + np.where(spm, MARK, before + 2 * MARK)
    middle_at = base + before + after + 3 * MARK
    stay = base - begin
    shifts = [np.where(plain, stay, to - start) for to, start in ((prefix_at, begin), (middle_at, middle), (suffix_at, suffix))]

    out = np.empty(int(lengths.sum()), np.uint8)
    for part, places in moves(np.stack([begin, middle, suffix], 1).ravel(), np.stack(shifts, 1).ravel(), len(texts.data)):
        out[places] = texts.data[part]
    for mark, places in zip(MARKS, (prefix_at, suffix_at, middle_at)):
        for i, byte in enumerate(mark.encode()):
            out[places[~plain] - MARK + i] = byte
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    return [string_array(out, lengths), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()),
            pa.array(characters(texts.data, begin, middle), pa.int64(), mask=plain),
            pa.array(characters(texts.data, middle, suffix), pa.int64(), mask=plain)]


def restored(texts: Texts, form: np.ndarray) -> pa.Array:
    """The texts as they were, from outputs and their forms."""
    data, begin, end = texts.data, texts.bounds[:-1], texts.bounds[1:]
    moved, spm = np.isin(form, ("psm", "spm")), form == "spm"
    found = np.flatnonzero((data[:-2] == ord("<")) & np.isin(data[1:-1], [ord(m[1]) for m in MARKS]) & (data[2:] == ord(">")))
    owner = np.searchsorted(texts.bounds, found, "right") - 1
    found = found[moved[owner] & (found + MARK <= end[owner])]
    if len(found) != 3 * np.count_nonzero(moved):
        raise ValueError("a rearranged text must hold each mark once")
    first, second, third = found.reshape(-1, 3).T
    swapped = spm[moved]
    prefix = np.where(swapped, second, first), np.where(swapped, third, second)
    suffix = np.where(swapped, first, second), np.where(swapped, second, third)

    lengths = end - begin - np.where(moved, 3 * MARK, 0)
    base = np.cumsum(lengths) - lengths
    starts, sources = np.stack([base] * 3, 1), np.stack([begin] * 3, 1)
    starts[moved, 1] += prefix[1] - prefix[0] - MARK
    starts[moved, 2] = base[moved] + lengths[moved] - (suffix[1] - suffix[0] - MARK)
    sources[moved] = np.stack([prefix[0], third, suffix[0]], 1) + MARK
    out = np.empty(int(lengths.sum()), np.uint8)
    for part, places in moves(starts.ravel(), (sources - starts).ravel(), len(out)):
        out[part] = data[places]
    return string_array(out, lengths)


def draws_of(doc_id: str, seed: int) -> Column:
    """Four numbers of 32 bits that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(rows.column(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def rearrange_texts(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Cut ``percent`` of 100 texts at two random tokens and put their middle last.

    ``form`` is ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (suffix before
    prefix; ``suffix_first`` of 100 rearranged texts) or ``plain`` (as it was; also every text that
    is empty or holds a mark). Adds ``n`` (tokens), ``form``, and ``prefix_chars`` and
    ``middle_chars``, null if plain. Null texts count as empty and come back empty.

    The choice depends on ``seed`` and the id alone, so reruns agree and rows that share an id are
    cut alike; a missing id counts as an empty one. Texts never leave their partition.
    """
    wrapped = rows.packed(docs, text, draws=draws_of(doc_id, seed))
    names = ["row", "text", "n", "form", "prefix_chars", "middle_chars"]

    def rearrange(batches):
        for batch in batches:
            for part in parts(batch, size=BATCH_BYTES):
                draws = pc.list_flatten(part["draws"]).to_numpy(zero_copy_only=False).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([part["row"], *rearranged(Texts(part["text"]), draws, percent, suffix_first)], names)

    schema = StructType([wrapped.schema["row"], StructField("text", StringType()), StructField("n", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())])
    return rows.unpacked(wrapped.mapInArrow(rearrange, schema), docs, text)


def restore_texts(docs: DataFrame, text: str = "text", form: str = "form") -> DataFrame:
    """Put the texts of :func:`rearrange_texts` back in their first order, from output and form
    alone. A form other than ``psm`` and ``spm``, or none, leaves the text as it is; null texts
    come back empty. All other columns stay."""
    wrapped = rows.packed(docs, text, shape=F.coalesce(rows.column(form), F.lit("plain")))

    def restore(batches):
        for batch in batches:
            for part in parts(batch, size=BATCH_BYTES):
                yield pa.RecordBatch.from_arrays([part["row"], restored(Texts(part["text"]), np.array(part["shape"].to_pylist(), dtype="U8"))], ["row", "text"])

    schema = StructType([wrapped.schema["row"], StructField("text", StringType())])
    return rows.unpacked(wrapped.mapInArrow(restore, schema), docs, text)
