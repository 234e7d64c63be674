import hashlib
import random
import re

import pytest

from lakemill.llm import fill_in_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return text, n, "plain", None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", n, "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", n, "psm", len(prefix), len(middle)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    words = ["été", "the", "汉字", "<", ">", "P>", "<M", "\x1f", "a b", "😀"]
    spaces = [" ", "\n", "\t\t", "\x0b \r", "\x0c"]
    texts = [None, "", " ", "\n\n", "x", " x", "x ", "has <P> mark", "S> start", "ends <", "long " * 300_000]
    texts += ["".join(rng.choice(rng.choice((words, spaces))) for _ in range(rng.randrange(40))) for _ in range(400)]
    values = [(None if i % 97 == 5 else i % 390, t, "n", i) for i, t in enumerate(texts)]
    return values, spark.createDataFrame(values, "doc_id long, text string, form string, row int").repartition(3)


def test_matches_plain_python(docs):
    values, table = docs
    got = fill_in_middle.rearrange_texts(table)
    assert got.columns == ["doc_id", "text", "row", "n", "form", "prefix_chars", "middle_chars"]
    found = {r.row: (r.text, r.n, r.form, r.prefix_chars, r.middle_chars) for r in got.collect()}
    assert found == {row: expected(doc_id, text) for doc_id, text, _, row in values}
    assert {f for _, _, f, _, _ in found.values()} == {"plain", "psm", "spm"}


def test_restores_every_text_from_output_and_form(docs):
    values, table = docs
    back = fill_in_middle.restore_texts(fill_in_middle.rearrange_texts(table, seed=3, percent=100, suffix_first=50))
    assert {r.row: r.text for r in back.collect()} == {row: text or "" for _, text, _, row in values}


def test_a_text_without_its_marks_is_refused(spark):
    with pytest.raises(Exception, match="each mark once"):
        fill_in_middle.restore_texts(spark.createDataFrame([("<P>a<S>b", "psm")], "text string, form string")).collect()


def test_empty_table(spark):
    empty = fill_in_middle.rearrange_texts(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0 and fill_in_middle.restore_texts(empty).count() == 0
