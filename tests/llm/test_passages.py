import random

from lakemill.llm import passages


def expected(docs, width):
    words = [(LAST if i is None else i, (t or "").encode().split()) for i, t in docs]
    first = {}
    for i, w in words:
        for a in range(len(w) - width + 1):
            key = tuple(w[a:a + width])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for a in range(len(w) - width + 1):
            if first[tuple(w[a:a + width])] < i:
                gone.update(range(a, a + width))
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


LAST = (1 << 63) - 1


def test_matches_plain_python(spark):
    rng = random.Random(3)
    shared = [rng.choices("abcdé", k=12) for _ in range(5)]
    docs = [(7, None), (9, ""), (None, "a b c d e f g"), (None, "a b c d e f g"), (50, "a b c d e f g"), (50, "a b c d e f g"), (8, "a " * 5000)]
    for i in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choices("abcdefgh", k=rng.randrange(9)) + rng.choice(shared)
        docs.append((100 + i * 7 % 83, rng.choice([" ", "\n ", "\t"]).join(words)))
    table = spark.createDataFrame([(i, t, str(k)) for k, (i, t) in enumerate(docs)], "doc_id long, text string, rank string")
    got = passages.drop_repeated_passages(table, 6, chunk_bytes=400).collect()
    want = expected(docs, 6)
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, r.n_removed, r.text) == want[int(r.rank)]
        assert sum(b - a for a, b in r.removed) == r.n_removed


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ids_of_any_size(spark):
    top = (1 << 63) - 1
    docs = spark.createDataFrame([(top, "a b c"), (-top, "a b c"), (0, "x a b c")], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in passages.drop_repeated_passages(docs, 3, chunk_bytes=4).collect()}
    assert got == {top: 3, -top: 0, 0: 3}
