import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemill.llm import backoff

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(low), "</s>"]


def walk(train, text, order, m):
    """Follow one text through an explicit automaton, one token at a time."""
    counts = Counter()
    for t in train:
        seq = ["<s>", *tokens(t)]
        for k in range(1, order + 1):
            counts.update(tuple(seq[i:i + k]) for i in range(len(seq) - k + 1))
    single = {k: c for k, c in counts.items() if len(k) == 1 and k != ("<s>",)}
    total, share = sum(single.values()), 0.5 * (len(single) + 1)

    def arc(state, word):
        if not state:
            return (single.get((word,), 0) + 0.5) / (total + share)
        fail = m / (counts[state] + m)
        return counts[(*state, word)] / (counts[state] + m) + fail * arc(state[1:], word)

    score, state = 0.0, ("<s>",)
    for word in tokens(text):
        score += math.log10(arc(state[-order + 1:] if order > 1 else (), word))
        state = (*state, word)
    base = sum(math.log10(arc((), word)) for word in tokens(text))
    return len(tokens(text)), sum((w,) in single for w in tokens(text)), total, base, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_a_token_by_token_walk(spark, order):
    rng = random.Random(order)
    texts = [None, "", " \n", "THE end", "é É"] + [" ".join(rng.choices(["the", "The", "end", "é", "of", "a", "</s>x", "b"], k=rng.randrange(40))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, i % 4 != 1, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, train boolean, score double")
    got = backoff.score_texts(docs, F.col("train"), order, 3.0, chunk_bytes=500).collect()
    train = [t for i, t in enumerate(texts) if i % 4 != 1]
    assert len(got) == len(texts)
    for r in got:
        want = walk(train, texts[r.doc_id], order, 3.0)
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[:3]
        assert math.isclose(r.base_score, want[3], rel_tol=1e-9) and math.isclose(r.score, want[4], rel_tol=1e-9)


def test_no_training_texts_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = backoff.score_texts(docs, F.lit(None)).first()
    assert row.train_tokens == 0 and row.n_known == 0 and row.score <= 0
    assert backoff.score_texts(docs.limit(0), F.lit(True)).count() == 0
