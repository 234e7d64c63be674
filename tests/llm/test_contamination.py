import random
import re

import pytest

from lakemill.llm import contamination
from lakemill.llm.contamination import find_contamination
from lakemill.operators.joins import bounded_broadcast

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, width):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(width, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for a in range(len(doc) - size + 1):
                if doc[a:a + size] == w[i:i + size]:
                    hit.update(range(a, a + size))
                    found.add(item)
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def test_matches_plain_python(spark):
    rng = random.Random(8)
    vocabulary = ["A", "b", "É", "é", "9", "c3"]
    items = [(f"q{i}", " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(14)] + [("none", "?!"), ("null", None), ("q0b", "a B"), ("q0c", "a-b")]
    texts = [None, "", "...", "a,b", "a b " * 4000] + [rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary + ["x", "y", "z"] * 4, k=rng.randrange(120))) for _ in range(50)]
    docs = spark.createDataFrame([(i % 30 or None, t, str(i), 0) for i, t in enumerate(texts)], "doc_id long, text string, key string, hits int")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), 5).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == expected(texts[int(r.key)], items, 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert not find_contamination(docs, items.limit(0)).first().contaminated


def test_large_benchmarks_send_hashes_alone(spark, monkeypatch):
    """With more windows than may be sent with their words, the texts' windows still aren't shuffled."""
    monkeypatch.setattr(contamination, "bounded_broadcast", lambda df, rows=3: bounded_broadcast(df, rows))
    items = spark.createDataFrame([(f"q{i}", " ".join(f"w{i + k}" for k in range(8))) for i in range(40)], "item_id string, text string")
    texts = [" ".join(f"w{i + k}" for k in range(6)) + " x" * 90 for i in range(30)] + ["x y z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = find_contamination(docs, items, 5)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {r.doc_id: (r.n_hit, len(r["items"]), r.contaminated) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert got == {i: (lambda w: (w[1], len(w[2]), w[3]))(expected(t, [(r.item_id, r.text) for r in items.collect()], 5)) for i, t in enumerate(texts)}


def test_only_wanted_texts_are_shuffled(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a b")], "item_id string, text string")
    plan = find_contamination(docs, items).select("doc_id", "n_words", "contaminated")._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "doc_id:" in plan.schema().simpleString() and "text:" not in plan.schema().simpleString()


@pytest.mark.parametrize("hash_set_bytes", [contamination.HASH_SET_BYTES, contamination.HASH_BYTES])
def test_repeated_and_odd_rows(spark, monkeypatch, hash_set_bytes):
    """Also with more hashes than may be sent to every task."""
    monkeypatch.setattr(contamination, "HASH_SET_BYTES", hash_set_bytes)
    items = [("q", "a b c d"), ("r", "c d e"), (None, "a b c"), ("s", "z")]
    texts = ["x A b, c d e y", "x A b, c d e y", "a b c", None, None, "", "z z", "c d " * 20000 + "e"]
    docs = spark.createDataFrame([(None if i % 3 else 1, t, {"m": 1}) for i, t in enumerate(texts)], "doc_id long, text string, `a.b` map<string,int>")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), 3)
    assert got.columns == ["doc_id", "text", "a.b", "n_words", "n_hit", "items", "hits", "contaminated"]
    want = [(None if i % 3 else 1, t, *(n, hit, [x for x in found if x != "null"], bad)) for i, t in enumerate(texts)
            for n, hit, found, bad in [expected(t, [(item or "null", passage) for item, passage in items], 3)]]
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()), key=str) == sorted(want, key=str)
