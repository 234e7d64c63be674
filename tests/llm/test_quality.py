import random

import numpy as np
import pyarrow as pa
import pytest

from lakemill.llm import quality, toxicity
from lakemill.llm.bags import labelled_sample

SYMBOLS = "#*$%&|<>"


def counts(text):
    words = (text or "").encode().split()
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            repeats += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    return len(words), sum(len(w.decode()) for w in words), sum(c in SYMBOLS for c in text or ""), repeats, len(covered)


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts: good prose, junk full of symbols, and a few with an insult."""
    rng = random.Random(5)
    prose = [a + b for a in ("the", "re", "mo", "sta", "li") for b in ("", "ment", "ning", "ble", "tor", "ver")]
    rows = []
    for i in range(600):
        words, bad, toxic = rng.choices(prose, k=rng.randrange(25, 90)), i % 5 == 0, i % 4 == 0
        if bad:
            words = [w + rng.choice(["###", "$$$", "%%%"]) for w in words]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["nitwit", "blockhead", "Nitwit!", "nitwitt" if i % 3 == 0 else "nitwit"]))
        rows.append((i, " ".join(words), int(not bad), int(toxic)))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_rule_counts_match_plain_python(spark, corpus):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a\na\n a\na", "é | É\n" * 30, "word " * 20000] + ["".join(rng.choices("ab \n#é", k=rng.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality.judge_quality(docs, corpus[1]).collect()
    assert len(got) == len(texts)
    for r in got:
        want = counts(texts[r.doc_id]) if r.doc_id != 5 else (20000, 80000, 0, 0, 20000)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)


@pytest.mark.parametrize("work, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_held_out_accuracy(spark, corpus, work, label):
    rows, table = corpus
    scored = work(table.select("doc_id", "text"), table.where("doc_id % 3 != 0")).collect()
    held = [(r.score, rows[r.doc_id][2 if label == "quality" else 3]) for r in scored if r.doc_id % 3 == 0]
    assert sum((s >= 0.5) == bool(y) for s, y in held) > 0.93 * len(held)


def test_verdicts_keep_good_prose(corpus):
    rows, table = corpus
    got = quality.judge_quality(table.select("doc_id", "text"), table.where("doc_id % 3 != 0")).where("doc_id % 3 = 0 and not base_failed").collect()
    assert sum(r.kept == bool(rows[r.doc_id][2]) for r in got) > 0.97 * len(got)


def test_samples_hold_copies_in_proportion(spark, monkeypatch):
    """A third of the invented rows have the same text."""
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 0, repeat('same ', 20), concat(repeat('other', 19), 10000 + id)) AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    samples, fit = [labelled_sample(docs, labels, "quality", 6000, 200_000)], quality.fit_positive_unlabelled
    monkeypatch.setattr(quality, "fit_positive_unlabelled", lambda good, unlabelled, prior: samples.append(unlabelled) or fit(good, unlabelled, prior))
    quality.score_quality(docs, labels, max_bytes=200_000)
    for sample in samples:
        texts = sample["text"].to_pylist()
        assert 1000 < len(texts) < 1450 and 0.25 < sum(t.startswith("same") for t in texts) / len(texts) < 0.42


def test_a_fit_in_parts_equals_one_over_all_texts(corpus, monkeypatch):
    good, others = (pa.table({"text": [r[1] for r in corpus[0] if r[2] == k or not k]}) for k in (1, 0))
    fits, cut = [], quality.bags_in_parts
    for size in (1 << 14, 1 << 30):
        monkeypatch.setattr(quality, "bags_in_parts", lambda column: cut(column, size))
        fits.append(quality.fit_positive_unlabelled(good, others, 0.8, steps=10))
    assert len(cut(others["text"], 1 << 14)) > 3 and np.allclose(fits[0].weights, fits[1].weights) and np.any(fits[0].weights)


@pytest.mark.parametrize("work", [quality.score_quality, quality.judge_quality, toxicity.score_toxicity])
def test_without_labels_or_texts(spark, work):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1, None), (2, None, 1)], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in work(docs, labels).collect())
    assert work(docs.limit(0), labels.limit(0)).count() == 0
