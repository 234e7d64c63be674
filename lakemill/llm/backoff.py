"""Score texts with an n-gram language model learned from a corpus of any size.

The model is a weighted automaton. Each counted n-gram shorter than the order is a state; a counted
continuation is an arc, anything else takes the state's failure arc to the next shorter history.
With c the counts of the training texts and m the smoothing weight, an arc's probability is

    p(w | history) = (c(history w) + m p(w | shorter history)) / (c(history) + m)

so a failure arc costs m / (c(history) + m), and the probabilities after any history sum to one.
Single tokens have (c + 0.5) / (N + 0.5 (V + 1)): N training tokens, V distinct ones, and one
share for all tokens never seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lakemill.llm import exchange, rows
from lakemill.llm.tokens import BASE, Texts, mix, sums_between

#: Stand for the start and the end of a text; no word has these hashes but by chance.
START, END = np.uint64(1), np.uint64(2)


class Grams:
    """All n-grams of a chunk of texts, by the position they end at."""

    def __init__(self, table: pa.Table, order: int):
        texts = Texts(table["text"], lower=True)
        texts.words()
        hashes = texts.word_hashes()
        # each text is laid out as start, words, end
        self.words = np.diff(texts.first)
        self.bounds = np.concatenate([[0], np.cumsum(self.words + 2)])
        tokens = np.zeros(int(self.bounds[-1]), np.uint64)
        self.inner = np.ones(len(tokens), bool)
        self.inner[self.bounds[:-1]] = self.inner[self.bounds[1:] - 1] = False
        tokens[self.inner] = hashes
        tokens[self.bounds[:-1]], tokens[self.bounds[1:] - 1] = START, END
        self.inner[self.bounds[1:] - 1] = True  # the end is a scored token
        place = np.arange(len(tokens)) - np.repeat(self.bounds[:-1], self.words + 2)
        # keys[k][i]: the n-gram of k + 1 tokens that ends at i, where the text has as many. The
        # lowest bit tells single tokens from longer ones.
        gram, at = tokens, np.flatnonzero(self.inner)
        self.places, self.keys = [at], [mix(tokens[at]) & ~np.uint64(1)]
        for k in range(1, order):
            longer = np.zeros(len(tokens), np.uint64)
            longer[k:] = mix(gram[k:] + tokens[:-k] * np.uint64(BASE) + np.uint64(k))
            gram, at = longer, np.flatnonzero(place >= k)
            self.places.append(at)
            self.keys.append(gram[at] | np.uint64(1))
        self.all = np.concatenate(self.keys)


def score_texts(docs: DataFrame, train: Column, order: int = 2, smoothing: float = 30.0,
                text: str = "text", chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """Add each text's log10 probability under the model of the texts for which ``train`` holds.

    Tokens are words in lower case (A-Z) and one end per text. Adds ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (from single tokens alone) and
    ``score``. A null text counts as empty: its only token is the end. A null ``train`` is false.
    Without training texts every token has the share of unseen ones; an empty table stays empty.

    The model may be larger than any machine, so no task holds all of it: a chunk of texts gets
    the counts of exactly the n-grams it contains, which are all the states and arcs that its
    texts can reach, and walks each text from left to right through them. The state after a token
    is the longest counted history, so the walk of all texts is done as one pass over arrays.
    """
    n = exchange.chunk_count(docs, text, chunk_bytes)
    learn = F.coalesce(train.cast("boolean"), F.lit(False))
    chunks = rows.packed(docs, text, learn=learn, chunk=rows.spread_chunk(docs, n))

    def ask(table):
        grams = Grams(table, order)
        learned = np.repeat(table["learn"].to_numpy(), grams.words + 2)
        seen = np.concatenate([learned[at] for at in grams.places])
        keys, place = np.unique(grams.all, return_inverse=True)
        return keys, np.bincount(place, seen, len(keys)).astype(np.uint64)

    def answer(keys, counts, _):
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, counts.astype(np.float64), len(distinct))
        single = total[(distinct & np.uint64(1)) == 0]
        return total[place].astype(np.uint64), single.sum(), np.count_nonzero(single)

    def use(table, counts, totals):
        tokens, distinct = totals
        grams = Grams(table, order)
        place = np.unique(grams.all, return_inverse=True)[1]
        counts = counts.astype(np.float64)[place]
        cuts = np.cumsum([0, *map(len, grams.keys)])
        inner = grams.places[0]
        size = len(grams.inner)
        history = np.zeros(size)  # by position: count of the history that a longer n-gram extends
        single = history[inner] = counts[:cuts[1]]
        ends = history[grams.bounds[1:] - 1]
        history[grams.bounds[:-1]] = ends  # a start comes as often as an end
        chance = np.zeros(size)
        chance[inner] = (single + 0.5) / (tokens + 0.5 * (distinct + 1))
        of_text = np.searchsorted(inner, grams.bounds)
        base = sums_between(np.log10(chance[inner]), of_text)
        for k in range(1, order):
            at, seen = grams.places[k], counts[cuts[k]:cuts[k + 1]]
            chance[at] = (seen + smoothing * chance[at]) / (history[at - 1] + smoothing)
            history = np.zeros(size)
            history[at] = seen
        return pa.table({"row": table["row"], "text": table["text"],
                         "n_tokens": pa.array(grams.words + 1, pa.int64()),
                         "n_known": pa.array(sums_between(single > 0, of_text), pa.int64()),
                         "train_tokens": pa.array(np.full(len(table), tokens, np.int64)),
                         "base_score": pa.array(base),
                         "score": pa.array(sums_between(np.log10(chance[inner]), of_text))})

    schema = StructType([chunks.schema["row"], chunks.schema["text"],
                         *[StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")],
                         *[StructField(c, DoubleType()) for c in ("base_score", "score")]])
    return rows.unpacked(exchange.ask_all(chunks, n, ask, answer, use, schema), docs, text)
