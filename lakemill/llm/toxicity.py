"""Find toxic documents by words, and by the parts that unseen spellings share with known words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from lakemill.llm import rows
from lakemill.llm.bags import Bags, Descent, calibrate, labelled_sample, sigmoid
from lakemill.llm.tokens import MARKS, parts

BUCKETS, SIZES, SPAN = 1 << 18, (3, 4), 4


def spans(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into spans of ``width`` words: bounds of all spans, and the first
    span of each text. A text without words has none."""
    counts = -(-np.diff(first) // width)
    start = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.append(first[owner] + (np.arange(len(owner)) - start[owner]) * width, first[-1]), start


def bags_of(column) -> Bags:
    return Bags(column, BUCKETS, SIZES, lower=True, separators=MARKS)


@dataclass
class ToxicityModel:
    """A word's vector is the mean vector of its parts, a span's that of its words; a softmax over
    them tells toxic spans from clean ones, and a text is as toxic as its worst span."""

    weights: np.ndarray  # by bucket: the vector's part in the softmax, toxic less clean
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def logits(self, bags: Bags) -> np.ndarray:
        bounds, start = spans(bags.texts.first, SPAN)
        scores = np.append(bags.means(self.weights, bounds) + self.offset, self.offset)
        worst = np.maximum.reduceat(scores, start[:-1]) if len(start) > 1 else np.empty(0)
        return np.where(np.diff(start) > 0, worst, self.offset)

    def scores(self, column) -> np.ndarray:
        return sigmoid(self.slope * self.logits(bags_of(column)) + self.shift)


def fit_toxicity(sample: pa.Table, dimensions: int = 8, steps: int = 80, rate: float = 0.3, seed: int = 5) -> ToxicityModel:
    """Learn part vectors and softmax together from ``text`` and ``label`` (1: toxic).

    Every span takes its text's label. Spans of clean wording occur under both labels and end near
    the overall share of toxic texts; only wording that is found in toxic texts alone stands out.
    """
    check = np.arange(len(sample)) % 4 == 3  # kept apart, to calibrate on
    tests, sample = sample.filter(pa.array(check)), sample.filter(pa.array(~check))
    bags, labels = bags_of(sample["text"]), sample["label"].to_numpy()
    bounds, start = spans(bags.texts.first, SPAN)
    target = np.repeat(labels, np.diff(start))
    if not len(target) or target.min() == target.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, 2.0 if len(target) and target[0] else -2.0)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = rng.normal(0, 1, (dimensions, 2)).astype(np.float32)
    offset = np.array([np.log(target.mean() / (1 - target.mean()))])
    descent = Descent(rate)
    for _ in range(steps):
        toward = softmax[:, 1] - softmax[:, 0]
        error = (sigmoid(bags.means(vectors @ toward, bounds) + offset[0]) - target) / len(target)
        by_bucket = bags.gradient(error, bounds, BUCKETS).astype(np.float32)
        pull = vectors.T @ by_bucket
        descent.step(vectors=(vectors, by_bucket[:, None] * toward + 1e-9 * vectors), softmax=(softmax, np.stack([-pull, pull], 1)), offset=(offset, np.array([error.sum()])))
    model = ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(offset[0]))
    model.slope, model.shift = calibrate(model.logits(bags_of(tests["text"])), tests["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", doc_id: str = "doc_id",
                   max_rows: int = 6000, max_bytes: int = 12 << 20) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    The model is fitted on at most about ``max_rows`` labelled texts and ``max_bytes`` of text and
    has a fixed size; every text is scored whole. Null texts count as empty and, like texts of
    white space only, get the score of a text without any sign of toxicity.
    """
    model = fit_toxicity(labelled_sample(docs, labels, label, max_rows, max_bytes, doc_id, text))
    wrapped = rows.packed(docs, text)

    def score(batches):
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([part["row"], part["text"], pa.array(model.scores(part["text"]))], ["row", "text", "score"])

    schema = StructType([*wrapped.schema, StructField("score", DoubleType())])
    return rows.unpacked(wrapped.mapInArrow(score, schema), docs, text)
