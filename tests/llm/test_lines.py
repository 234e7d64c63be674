import random

import numpy as np
import pytest

from lakemill.llm import lines

SPACES = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(texts, min_docs, min_chars):
    split = [(t or "").split("\n") for t in texts]
    found = {}
    for i, doc in enumerate(split):
        for line in doc:
            found.setdefault(lower(line.strip(SPACES)), set()).add(i)
    drop = {k for k, docs in found.items() if len(docs) >= min_docs and len(k) >= max(1, min_chars)}
    kept = [[x for x in doc if lower(x.strip(SPACES)) not in drop] for doc in split]
    return [("\n".join(k), len(d), len(d) - len(k)) for d, k in zip(split, kept)]


@pytest.mark.parametrize("min_chars", [1, 3])
def test_matches_plain_python(spark, min_chars):
    rng = random.Random(4)
    pool = ["Home", " home\t", "É menu", "é menu", "", "  ", "x", "\x0bfoot er", "a b", "İ", "Ünï"] + [f"line {i}" for i in range(40)]
    texts = [None, "", "\n", "\n\n", "home", "word " * 30000] + ["\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for _ in range(60)]
    docs = spark.createDataFrame([(i % 50, t, "s", "c") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string, chunk string")
    got = lines.drop_shared_lines(docs, 5, min_chars, chunk_bytes=600)
    assert got.columns == ["doc_id", "text", "chunk", "n_lines", "n_dropped"]
    want = sorted((i % 50, *x) for i, x in enumerate(expected(texts, 5, min_chars)))
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want


def test_empty_table(spark):
    assert lines.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i % 3 or None, t) for i, t in enumerate(["a\nb", "a\nb", "a\na", "", None])], "doc_id long, text string")
    done = lines.drop_shared_lines(docs, 3, chunk_bytes=4)
    plan = done._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "FlatMapCoGroupsInArrow":
        plan = plan.children().head()
    assert "text" in plan.left().schema().simpleString()
    asked = plan.right()
    while asked.nodeName() != "MapInArrow":  # all that is shuffled on the way to the counts
        assert "text" not in asked.schema().simpleString()
        asked = asked.children().head()
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in done.collect()), key=str) == sorted(
        [(None, "b", 2, 1), (1, "b", 2, 1), (2, "", 2, 2), (None, "", 1, 0), (1, "", 1, 0)], key=str)


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 20000, dtype=np.uint64))
    index = lines.PerfectHash(keys)
    assert np.array_equal(np.sort(index(keys)), np.arange(len(keys)))
