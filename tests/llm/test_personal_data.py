import hashlib
import random
import re

from pyspark.sql import functions as F

from lakemill.llm import personal_data
from lakemill.llm.personal_data import KINDS, find_personal_data
from lakemill.llm.queries import personal_data_spans

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def certain(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_certain_finds_match_plain_python(spark):
    """All addresses and numbers here are made up for the test."""
    rng = random.Random(6)
    bits = ["é", " ", "a.b", "@", "x-y.org", "_", "+1", "(555)", " 01-", "4111 1111 1111 1111", "1.2.3.4", ".5", "256", "0255", ".", "-", "+", "\n", "7", "𝒳"]
    texts = [None, "", "a@b.c_d@e.f", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "+(((1", "a." * 900 + "@b" + ".c" * 900] + ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ip string")
    got = find_personal_data(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = {(s.kind, s.start, s.end) for s in r.spans}
        for kind in KINDS:
            want = [m.span() for m in re.finditer(BASE[kind], texts[r.doc_id] or "", re.A) if certain(kind, m[0])]
            assert [(s.start, s.end) for s in r[kind]] == want, (kind, texts[r.doc_id])
            assert {(kind, *s) for s in want} <= spans


def test_very_long_words(spark):
    docs = spark.createDataFrame([(1, "a" * 100000), (2, "1" * 100000), (3, "1.2_" * 20000), (4, "a@b.c " * 1500)], "doc_id long, text string")
    got = {r.doc_id: r.email for r in find_personal_data(docs).collect()}
    assert [(s.start, s.end) for s in got.pop(4)] == [(i, i + 5) for i in range(0, 9000, 6)]
    assert not any(got.values())


def test_trees_find_disguised_addresses_and_leave_codes_alone(spark):
    """Invented contact data and part numbers."""
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = []
    for i in range(400):
        contact = rng.choice([f"joe{i}@mail.example.org", f"+1 ({digits(3)}) {digits(3)}-{digits(4)}"])
        texts.append(f"write to {contact} about part x{digits(9)}b and part y{digits(8)}c today")
    texts += ["write to ann (at) example (dot) org today", "write to (555) 201-3344 today", "about part z123456789q today"]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id >= 400").orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in got] == [["email"], ["phone"], []]


def test_common_disguised_data_is_found(spark):
    """Invented contact data in every fifth text, and look-alikes: part numbers, wrong card numbers and
    IP addresses, dates, order numbers and prices."""
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    sure = [lambda: f"joe{digits(3)}@mail.example.org", lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", lambda: "4111 1111 1111 1111", lambda: f"10.{rng.randrange(256)}.7.{rng.randrange(100, 256)}"]
    alike = [lambda: f"x{digits(9)}b", lambda: "4111 1111 1111 1112", lambda: f"10.{rng.randrange(256, 999)}.7.{digits(3)}", lambda: f"20{digits(2)}-10-1{digits(1)}", lambda: f"1{digits(8)}", lambda: "pears @ 3.50"]
    hidden = [(lambda: f"ann{digits(2)} (at) example (dot) org", "email"), (lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", "phone")]
    texts, want = [], []
    for i in range(1000):
        made, kind = hidden[i // 5 % 2] if i % 5 == 0 else (rng.choice(alike), None)
        value = made()
        texts.append(f"write to {rng.choice(sure)()} or see {value}. Then wait")
        want.append((kind, texts[-1].index(value), texts[-1].index(value) + len(value)) if kind else None)
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        certain = {(k, s.start, s.end) for k in KINDS for s in got[i][k]}
        assert {tuple(s) for s in got[i].spans} - certain == ({want[i]} if want[i] else set()), text


def test_trees_learn_from_every_text(spark):
    """Invented addresses in 60,000 texts. Only 16 hold a look-alike, a made-up part number, and the trees
    need ten."""
    i = F.col("doc_id")
    other = F.when(i == 5, "ann (at) example (dot) org").when(i % 3750 == 7, "x123456789b").otherwise("nobody")
    docs = spark.range(60_000).select(F.col("id").alias("doc_id")).withColumn("text", F.concat(F.lit("write to joe"), i, F.lit("@example.org or "), other))
    got = find_personal_data(docs).where((i == 5) | (i == 7)).orderBy(i).collect()
    assert [[(s.kind, s.start) for s in r.spans] for r in got] == [[("email", 9), ("email", 29)], [("email", 9)]]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digest_names_kind_and_place_of_each_certain_find(spark, tmp_path):
    """The address and the number are made up for the test."""
    spark.createDataFrame([(1, "é a@b.c or 1.2.3.4"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    assert got[1].base_sha256 == hashlib.sha256(b"email:2:7,ip:11:18").hexdigest() and got[1].spans == "email:2:7,ip:11:18"
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[2].spans == ""


def test_spans_that_no_earlier_one_reaches_into(spark):
    rng = random.Random(6)
    cases = [sorted((s, -(s + rng.randrange(1, 12)), 1) for s in (rng.randrange(size * 4) for _ in range(size))) for size in (0, 1, 7, 700)]
    table = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, spans array<struct<start:int,back:int,rank:int>>")
    got = {r.i: [(s.start, -s.back) for s in r.kept] for r in table.select("i", personal_data.first_apart(F.col("spans"), 16).alias("kept")).collect()}
    for i, case in enumerate(cases):
        assert got[i] == [(s, -b) for k, (s, b, _) in enumerate(case) if all(-other <= s for _, other, _ in case[:k])]


def test_a_long_list_of_numbers(spark):
    """Made-up numbers, all in one run without other characters."""
    text = " +".join(f"49 {i % 900 + 100} {i % 9000 + 1000:07}" for i in range(4000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, "+" + text)], "doc_id long, text string")).first()
    assert len(found.phone) > 0 and all(found.spans[k].end <= found.spans[k + 1].start for k in range(len(found.spans) - 1) if found.spans[k].kind == found.spans[k + 1].kind)
    assert all(("+" + text)[s.start:s.end] == s.value for s in found.phone)
