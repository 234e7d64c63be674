"""Tell good web text from junk: rules, a classifier for labelled rows, and one that learns from
good examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from lakemill.llm import rows
from lakemill.llm.bags import Bags, Descent, bounded_sample, calibrate, labelled_sample, sigmoid
from lakemill.llm.lines import line_spans
from lakemill.llm.tokens import BASE, Texts, mix, parts, span_hashes, sums_between, window_hashes

BUCKETS, SIZES = 1 << 16, (2, 3)
SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1


def bags_of(column) -> Bags:
    """Hashed words, pairs of neighbouring words and character n-grams, in the case they have."""
    return Bags(column, BUCKETS, SIZES, lower=False, pairs=True)


def bags_in_parts(column, size: int = 1 << 20) -> list[Bags]:
    """Bags of about ``size`` bytes of text each, which bounds the working memory of a fit."""
    return [bags_of(part["text"]) for part in parts(pa.table({"text": column}), size=size)]


@dataclass
class QualityModel:
    """Logistic regression over the mean features of a text's words."""

    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def logits(self, bags: Bags) -> np.ndarray:
        return bags.means(self.weights, bags.texts.first) + self.offset

    def scores(self, column) -> np.ndarray:
        return sigmoid(self.slope * self.logits(bags_of(column)) + self.shift)


def _held_back(sample: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Three quarters to fit on and one to calibrate on."""
    check = np.arange(len(sample)) % 4 == 3
    return sample.filter(pa.array(~check)), sample.filter(pa.array(check))


def _descend(model: QualityModel, bags: list[Bags], slopes: Callable[[np.ndarray], np.ndarray], steps: int, rate: float) -> None:
    offset, descent = np.array([model.offset]), Descent(rate)
    ends = np.cumsum([len(b.texts) for b in bags])
    for _ in range(steps):
        error = slopes(np.concatenate([model.logits(b) for b in bags]))
        gradient = sum(b.gradient(e, b.texts.first, BUCKETS) for b, e in zip(bags, np.split(error, ends[:-1])))
        descent.step(weights=(model.weights, gradient), offset=(offset, np.array([error.sum()]) * 0.1))
        model.offset = float(offset[0])


def fit_logistic(sample: pa.Table, steps: int = 60, rate: float = 1.0) -> QualityModel:
    """Fit on ``text`` and ``label`` (1: good) by log loss. Without both labels, scores are near the
    one that there is, and 1/2 without any."""
    fit, check = _held_back(sample)
    labels, model = fit["label"].to_numpy(), QualityModel(np.zeros(BUCKETS))
    if not len(labels) or labels.min() == labels.max():
        model.shift = (6.0 * labels[0] - 3.0) if len(labels) else 0.0
        return model
    _descend(model, bags_in_parts(fit["text"]), lambda logits: (sigmoid(logits) - labels) / len(labels), steps, rate)
    model.slope, model.shift = calibrate(model.logits(bags_of(check["text"])), check["label"].to_numpy())
    return model


def fit_positive_unlabelled(good: pa.Table, unlabelled: pa.Table, prior: float, steps: int = 60, rate: float = 1.0) -> QualityModel:
    """Minimise the non-negative unbiased risk: with ``prior`` the share p of good texts,

        p E_good[loss as good] + max(0, E_unlabelled[loss as junk] - p E_good[loss as junk])

    The second part estimates the loss on junk, which no row is marked as. When overfitting drives
    it below zero, its gradient is followed the other way until it is back.
    """
    model = QualityModel(np.zeros(BUCKETS))
    if not len(good) or not len(unlabelled):
        model.shift = float(np.log(prior / (1 - prior)))
        return model
    bags = bags_in_parts(pa.chunked_array([*good["text"].chunks, *unlabelled["text"].chunks]))
    is_good = np.arange(len(good) + len(unlabelled)) < len(good)
    weight = np.where(is_good, prior / len(good), 1 / len(unlabelled))

    def slopes(logits: np.ndarray) -> np.ndarray:
        as_junk = np.where(is_good, -weight, weight)
        risk = (np.logaddexp(0, logits) * as_junk).sum()
        toward_junk = sigmoid(logits) * as_junk
        toward_good = np.where(is_good, (sigmoid(logits) - 1) * weight, 0)
        return toward_good + toward_junk if risk >= 0 else -toward_junk

    _descend(model, bags, slopes, steps, rate)
    return model


#: Text scored at a time; its feature bags take many times as much memory.
SCORED_BYTES = 2 << 20


def _scored(docs: DataFrame, text: str, model: QualityModel) -> DataFrame:
    wrapped = rows.packed(docs, text)

    def score(batches):
        for batch in batches:
            for part in parts(batch, size=SCORED_BYTES):
                yield pa.RecordBatch.from_arrays([part["row"], part["text"], pa.array(model.scores(part["text"]))], ["row", "text", "score"])

    return rows.unpacked(wrapped.mapInArrow(score, StructType([*wrapped.schema, StructField("score", DoubleType())])), docs, text)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", doc_id: str = "doc_id",
                  max_rows: int = 6000, max_bytes: int = 8 << 20) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good, learned from trusted good
    texts and unlabelled web text.

    Rows with a positive ``label`` are the trusted texts; any texts of ``docs`` serve as unlabelled
    ones, whatever their label. The share of good texts among the labelled rows estimates the class
    prior; a quarter of those rows is kept out of the fit and turns its result into probabilities.
    Either sample has about ``max_bytes`` of text at most. Every text is scored whole; null
    texts count as empty, and texts without words get the score that the offset alone gives.
    """
    known = labelled_sample(docs, labels, label, max_rows, max_bytes, doc_id, text)
    marks = known["label"].to_numpy()
    fit, check = _held_back(known)
    prior = float(np.clip(marks.mean() if len(marks) else 0.5, 0.02, 0.98))
    unlabelled = bounded_sample(docs, max_bytes, text)
    model = fit_positive_unlabelled(fit.filter(pa.array(fit["label"].to_numpy() > 0)), unlabelled, prior)
    if len(np.unique(check["label"].to_numpy())) == 2:
        model.slope, model.shift = calibrate(model.logits(bags_of(check["text"])), check["label"].to_numpy())
    return _scored(docs, text, model)


class RuleCounts:
    """What the fixed rules look at, for many texts at once."""

    def __init__(self, column, window: int = 8):
        texts = Texts(column)
        texts.words()
        self.words = np.diff(texts.first)
        doc = np.repeat(np.arange(len(texts)), self.words)
        chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        self.word_chars = sums_between(chars[texts.ends] - chars[texts.starts], texts.first)
        self.symbols = sums_between(SYMBOLS[texts.data], texts.bounds)
        # lines with a word that an earlier line of the text equals
        _, line_doc, starts, ends = line_spans(texts)
        full = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
        line_doc, keys = line_doc[full], span_hashes(texts.data, starts[full], ends[full])
        first = np.unique(mix(keys + line_doc.astype(np.uint64) * np.uint64(BASE)), return_index=True)[1]
        self.dup_lines = np.bincount(line_doc, minlength=len(texts)) - np.bincount(line_doc[first], minlength=len(texts))
        # words inside windows that the text has more than once
        at = np.arange(max(0, len(doc) - window + 1))
        at = at[doc[at] == doc[at + window - 1]] if len(at) else at
        keys = mix(window_hashes(texts.word_hashes(), at, at + window) + doc[at].astype(np.uint64) * np.uint64(BASE))
        _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        often = at[times[place] > 1]
        cover = np.zeros(len(doc) + 1, np.int64)
        np.add.at(cover, often, 1)
        np.add.at(cover, often + window, -1)
        self.repeat_words = sums_between(np.cumsum(cover[:-1]) > 0, texts.first)


def judge_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", doc_id: str = "doc_id",
                  min_words: int = 20, max_repeated: float = 0.3, min_score: float = 0.4,
                  max_rows: int = 6000, max_bytes: int = 12 << 20) -> DataFrame:
    """Add the counts of each text, ``base_failed``, ``score`` and the verdict ``kept``.

    A text fails the fixed rules with under ``min_words`` words, or with more than ``max_repeated``
    of them inside 8-word windows that it holds twice or more. Texts that pass are kept if a
    logistic regression over hashed words and character n-grams, calibrated on labelled rows that
    it was not fitted on, gives at least ``min_score``. Null and empty texts have no words and fail.
    The fit takes about ``max_rows`` labelled rows and ``max_bytes`` of text at most.
    """
    model = fit_logistic(labelled_sample(docs, labels, label, max_rows, max_bytes, doc_id, text))
    wrapped = rows.packed(docs, text)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches):
        for batch in batches:
            for part in parts(batch):
                c, score = RuleCounts(part["text"]), model.scores(part["text"])
                failed = (c.words < min_words) | (c.repeat_words > max_repeated * c.words + 1e-9)
                counts = [pa.array(x, pa.int64()) for x in (c.words, c.word_chars, c.symbols, c.dup_lines, c.repeat_words)]
                yield pa.RecordBatch.from_arrays([part["row"], part["text"], *counts, pa.array(failed), pa.array(score), pa.array(~failed & (score >= min_score))],
                                                 ["row", "text", *names, "base_failed", "score", "kept"])

    schema = StructType([*wrapped.schema, *[StructField(c, LongType()) for c in names], StructField("base_failed", BooleanType()), StructField("score", DoubleType()), StructField("kept", BooleanType())])
    return rows.unpacked(wrapped.mapInArrow(judge, schema), docs, text)
