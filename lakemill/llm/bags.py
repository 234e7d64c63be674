"""Texts as bags of hashed features, and bounded labelled samples to fit text classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import rows
from lakemill.llm.tokens import BASE, BYTE, SPACE, Texts, mix, ragged, sums_between, window_hashes


class Bags:
    """The words of many texts. Each distinct word has its parts looked up once: the word itself
    and its character n-grams, between marks for the word's start and end.

    ``word[i]`` is the distinct word at position i; part ``bucket[j]`` belongs to word ``owner[j]``.
    ``pair`` holds a feature for each word and the one before it; a repeated word has one of its own.
    """

    def __init__(self, column, buckets: int, sizes: tuple[int, ...], lower: bool, pairs: bool = False, separators: np.ndarray = SPACE):
        self.texts = texts = Texts(column, lower)
        texts.words(separators)
        hashes = texts.word_hashes()
        distinct, at, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        lengths = texts.ends[at] - texts.starts[at]
        # the distinct words one after another, as <word>
        first = np.cumsum(lengths + 2) - lengths - 2
        data = np.full(int((lengths + 2).sum()), ord(">"), np.uint8)
        data[first] = ord("<")
        data[ragged(first + 1, lengths)] = texts.data[ragged(texts.starts[at], lengths)]
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        edges = np.append(chars, len(data))
        of = np.searchsorted(first, chars, "right") - 1
        last = np.searchsorted(of, np.arange(len(at)), "right")  # end of each word's characters
        bucket, owner = [distinct % np.uint64(buckets)], [np.arange(len(at))]
        values = BYTE[data]
        for n in sizes:
            begin = np.flatnonzero(np.arange(len(chars)) + n <= last[of]) if len(chars) else np.empty(0, np.int64)
            bucket.append(window_hashes(values, edges[begin], edges[begin + n]) % np.uint64(buckets))
            owner.append(of[begin])
        self.bucket, self.owner = np.concatenate(bucket).astype(np.int32), np.concatenate(owner).astype(np.int32)
        self.share = 1 / np.maximum(1, np.bincount(self.owner, minlength=len(at)))
        self.pair = None
        if pairs:
            before = np.roll(hashes, 1)
            before[texts.first[:-1][texts.first[:-1] < len(hashes)]] = 0
            self.pair = (np.where(before == hashes, np.uint64(BASE), mix(hashes + before * np.uint64(BASE))) % np.uint64(buckets)).astype(np.int32)

    def word_scores(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of the parts of each distinct word."""
        return np.bincount(self.owner, weights[self.bucket], len(self.share)) * self.share

    def position_scores(self, weights: np.ndarray) -> np.ndarray:
        scores = self.word_scores(weights)[self.word]
        return scores if self.pair is None else scores + weights[self.pair]

    def means(self, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean score of the words between each two bounds, 0 where there are none."""
        return sums_between(self.position_scores(weights), bounds) / np.maximum(1, np.diff(bounds))

    def gradient(self, slopes: np.ndarray, bounds: np.ndarray, buckets: int) -> np.ndarray:
        """What a slope for each mean is for each weight."""
        sizes = np.diff(bounds)
        by_position = np.repeat(slopes / np.maximum(1, sizes), sizes)
        by_word = np.bincount(self.word, by_position, len(self.share)) * self.share
        total = np.bincount(self.bucket, by_word[self.owner], buckets)
        return total if self.pair is None else total + np.bincount(self.pair, by_position, buckets)


class Descent:
    """Gradient descent with momentum. Each array's largest slope makes a step of about ``rate``, so
    a feature moves in proportion to the texts that ask for it, and rare ones stay near zero."""

    def __init__(self, rate: float):
        self.rate, self.seen, self.t = rate, {}, 0

    def step(self, **pairs: tuple[np.ndarray, np.ndarray]) -> None:
        self.t += 1
        for name, (values, slope) in pairs.items():
            mean, power = self.seen.get(name, (np.zeros_like(values), 0.0))
            mean += 0.1 * (slope - mean)
            power += 0.05 * (float(np.abs(slope).max()) - power)
            self.seen[name] = mean, power
            values -= self.rate * (mean / (1 - 0.9 ** self.t)) / (power / (1 - 0.95 ** self.t) + 1e-12)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the logits probabilities of label 1 (Platt's method)."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    x = np.stack([logits, np.ones(len(logits))], 1)
    positive = labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ fit)
        slope = x.T @ (p - target) + 1e-3 * (fit - [1, 0])
        fit -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope).clip(-2, 2)
    return (float(fit[0]), float(fit[1])) if fit[0] > 0 else (1.0, 0.0)


def bounded_sample(texts: DataFrame, max_bytes: int, text: str = "text", *more: str) -> pa.Table:
    """``text`` and the columns ``more`` of rows with about ``max_bytes`` of text in all; of all rows if
    they have no more. Rows are chosen by a hash of all their columns, so copies of a text under
    different ids are taken in proportion. Rows without text are left out."""
    texts = texts.where(rows.column(text).isNotNull())
    size = texts.agg(F.sum(F.octet_length(rows.column(text)) + 64)).first()[0] or 0
    if size > max_bytes:
        texts = texts.where(rows.row_chunk(texts, 1 << 20) < int(max_bytes / size * (1 << 20)))
    return texts.select(rows.column(text).alias("text"), *more).toArrow()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int,
                    doc_id: str = "doc_id", text: str = "text") -> pa.Table:
    """Texts with their label: ``text`` and ``label`` of about ``max_rows`` labelled documents at
    most, and about ``max_bytes`` of text. Null labels and ids are left out."""
    known = labels.select(rows.column(doc_id).alias("key"), (rows.column(label) > 0).cast("double").alias("label")).dropna()
    count = known.count()
    if count > max_rows:  # which bounds what is broadcast
        known = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(max_rows / count * (1 << 20)))
    texts = docs.select(rows.column(doc_id).alias("key"), rows.column(text).alias("text"))
    return bounded_sample(texts.join(F.broadcast(known), "key"), max_bytes, "text", "label")
