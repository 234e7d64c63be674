import random
from collections import Counter, defaultdict

import pytest

from lakemill.llm import mixing


def expected_targets(sizes, weights, budget, most):
    """Share by weight, take back what is over, share that again, until nothing is over."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), budget * sum(sizes.values()), set(names)
    while free and left > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        over = {s for s in free if target[s] >= most * sizes[s]}
        left = sum(target[s] - most * sizes[s] for s in over)
        for s in over:
            target[s] = most * sizes[s]
        free -= over
    return target


def table(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, source string, size string").repartition(5)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    names = ["é", "a", "B", "b", None, "😀", ""]
    made = [(i, " \t".join(["w"] * rng.choice([0, 1, 5, 30, 200])), rng.choice(names[:6] if i % 3 else names[:1]), "x") for i in range(3000)]
    return made + [(None, None, None, None), (5, "", "empty", None), (9000, "w " * 5000, "a", None), (9001, "tiny source", "", None)]


def test_sources_come_near_their_targets(spark, texts):
    mix = mixing.mix_sources(table(spark, texts), weights=(3, 1, 2), budget=1.5, most=2)
    assert mix.columns == ["doc_id", "source", "size", "source_size", "target", "copies", "taken"]
    got = mix.collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((i, s, len((t or "").split())) for i, t, s, _ in texts)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken == r.copies * r.size <= 2 * r.size
    want = expected_targets(sizes, (3, 1, 2), 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert abs(r.copies - (r.target / r.source_size if r.source_size else 0)) < 1
    for name, words in taken.items():
        assert abs(words - want[name]) <= largest[name] / 2 + 1e-6
    again = mixing.mix_sources(table(spark, texts[::-1]), weights=(3, 1, 2), budget=1.5, most=2).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_every_document_is_taken_as_often_as_expected(spark):
    docs = table(spark, [(i, "w " * (1 + i % 4), "a", None) for i in range(400)])
    times = Counter()
    for seed in range(8):
        times.update({r.doc_id: r.copies for r in mixing.mix_sources(docs, budget=0.4, seed=seed).collect()})
    by_size = [sum(times[i] for i in range(k, 400, 4)) / 800 for k in range(4)]
    assert all(abs(rate - 0.4) < 0.07 for rate in by_size)


def test_equal_rows_share_their_copies(spark):
    docs = table(spark, [(1, "a b", "a", None)] * 1000 + [(None, "a b", None, None)] * 10)
    got = Counter((r.doc_id, r.copies) for r in mixing.mix_sources(docs, budget=0.75).collect())
    assert got[None, 2] == 10  # at its limit, so the other source takes 1475 words
    assert got[1, 0] + got[1, 1] == 1000 and got[1, 1] in (737, 738)


def test_texts_come_as_often_as_taken(spark, texts):
    docs = table(spark, [t for t in texts if t[0] is not None and t[0] != 5])
    mix = mixing.mix_sources(docs, budget=1.3)
    found = Counter(r.doc_id for r in mixing.taken_texts(docs, mix).collect())
    assert found == Counter({r.doc_id: r.copies for r in mix.collect() if r.copies})
    with pytest.raises(ValueError, match="identify"):
        mixing.taken_texts(docs.union(docs), mixing.mix_sources(docs.union(docs)))


def test_other_tables(spark):
    assert mixing.mix_sources(table(spark, [(1, "a", "b", "c")]).where("doc_id = 2")).count() == 0
    held = table(spark, [(1, "a b", "s", "c")]).selectExpr("*", "map('k', 1) as tags")
    assert mixing.mix_sources(held, budget=2).first().tags == {"k": 1}
    with pytest.raises(ValueError, match="positive"):
        mixing.mix_sources(held, weights=(1, 0))
