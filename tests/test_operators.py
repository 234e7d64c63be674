"""Edge cases of single operators on small rows built here (odd rows included)."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakemill.functions.bands import DISTANCE_EDGES, band_ordinal
from lakemill.functions.geo import haversine_km
from lakemill.functions.numeric import clean_numeric_text
from lakemill.operators import events, joins, passengers, quality, relational, table_edits, text, trips
from lakemill.operators.metrics import error_rate_alarm, extract_log_values
from lakemill.operators.aggregates import quantiles


def test_clean_trips_distance_filter(spark):
    ts = dt.datetime(2025, 1, 4, 23, 30)
    rows = [(1, ts, ts, 1, d, 1, 2, 5.0, 6.0, 0.0) for d in (None, -0.1, 0.0, 3.0)]
    df = spark.createDataFrame(rows, trips.TRIP_SCHEMA)
    out = trips.clean_trips(df).collect()
    assert sorted(r.trip_distance for r in out) == [0.0, 3.0]
    assert {r.pickup_date for r in out} == {"2025-01-04"}


def test_distance_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.99, 1.0, 5.0, 10.0, 15.0, None)], "d double")
    got = [r[0] for r in df.select(band_ordinal(F.col("d"), DISTANCE_EDGES)).collect()]
    assert got == [0, 0, 1, 2, 3, 4, None]


def test_age_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in (4.9, 5.0, 18.0, 28.0, 40.0, 65.0, -1.0, 120.0, None)], "Age double")
    got = [r.age_groups for r in passengers.age_bands(df).collect()]
    assert got == ["baby", "teenagers", "youth", "adults", "middle-aged", "elderly", "baby", "elderly", None]


def test_haversine(spark):
    df = spark.createDataFrame([(40.0, -73.0, 40.0, -73.0), (0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-9)
    assert got[1] == pytest.approx(111.195, abs=1e-3)
    assert got[2] is None


def test_duration_and_speed(spark):
    t0 = dt.datetime(2025, 1, 1, 10, 0)
    rows = [(t0, t0 + dt.timedelta(minutes=4), 2.0), (t0, t0, 2.0), (t0, t0 - dt.timedelta(minutes=4), 2.0)]
    df = spark.createDataFrame(rows, "pickup_ts timestamp, dropoff_ts timestamp, trip_distance double") \
        .withColumns({"pickup_date": F.lit("2025-01-01"), "VendorID": F.lit(1)})
    got = [r.trip_speed for r in trips.duration_and_speed(df).collect()]
    assert got == [0.5, None, -0.5]


def test_iqr_flags(spark):
    """Quartiles 10 and 20 put the fences at -5 and 35, which themselves are no outliers."""
    rows = [-5.0, -5.1, 35.0, 35.1, None] + [10.0] * 40 + [20.0] * 40
    flagged = trips.flag_iqr_outliers(spark.createDataFrame([(v,) for v in rows], "total_amount double"))
    got = {r.total_amount: r.amount_anomalies for r in flagged.collect()}
    assert got == {-5.0: False, -5.1: True, 35.0: False, 35.1: True, None: None, 10.0: False, 20.0: False}


def test_flag_iqr_outliers_uses_global_quartiles(spark):
    values = [float(v) for v in range(1, 101)] + [1000.0, None]
    df = spark.createDataFrame([(v,) for v in values], "total_amount double")
    out = {r.total_amount: r.amount_anomalies for r in trips.flag_iqr_outliers(df).collect()}
    assert out[1000.0] is True and out[50.0] is False and out[None] is None


def test_exact_lower_quantiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    row = quantiles(df, "x", [0.25, 0.5, 0.75], rel_error=0).first()
    assert tuple(row) == (1.0, 2.0, 3.0)


def test_numeric_cells(spark):
    cells = ["'1.5", " ", "''2", "abc", "", "..", " 2e3 ", "-.5", None, "'  7 "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(clean_numeric_text(F.col("c"))).collect()]
    assert got == [1.5, None, None, None, None, None, 2000.0, -0.5, None, 7.0]


def test_item_categories(spark):
    # Made-up delivery payloads for the test.
    payloads = ['{"item_id": 99}', '{"item_id": 100}', '{"item_id": 249}', '{"item_id": 250}', '{"item_id": 500}',
                '{"item_id": 750}', '{"item_id": null}', '{"item_id": "x"}', '{"item_id": "249.9"}',
                '{"item_id": 249.9}', '{"item_id": true}', '{}']
    data = [(str(i), base64.b64encode(p.encode()).decode()) for i, p in enumerate(payloads)]
    out = events.enrich_records(spark.createDataFrame(data, "recordId string, data string")).orderBy(
        F.col("recordId").cast("int")).collect()
    cats = [json.loads(base64.b64decode(r.data))["category"] for r in out]
    assert cats == ["Books", "Clothing", "Clothing", "Instruments", "Electronics", "Books", "Other", "Other",
                    "Other", "Clothing", "Books", "Other"]
    assert json.loads(base64.b64decode(out[-1].data)) == {"user_id": None, "item_id": None, "price": None,
                                                         "category": "Other"}


def test_failed_records_keep_their_data(spark):
    bad = ["not base64!", base64.b64encode(b"[1]").decode(), base64.b64encode(b"null").decode(),
           base64.b64encode(b'{"a": 1, "a": 2}').decode(), base64.b64encode(b"\xff\xfe{}").decode(),
           base64.b64encode(b'{"a": ').decode()]
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(bad)], "recordId string, data string")
    out = events.enrich_records(df).collect()
    assert all(r.result == "ProcessingFailed" for r in out)
    assert sorted(r.data for r in out) == sorted(bad)


def test_click_parsing_drops_logins_and_bad_json(spark):
    # Made-up click messages for the test.
    msgs = [b'{"timestamp": "2025-01-01 00:00:01", "user_id": "u1", "action": "login", "item_id": null, "price": null}',
            b'{"timestamp": "2025-01-01 00:00:02", "user_id": "u1", "action": "view_item", "item_id": 5',
            b'{"timestamp": "2025-01-01 00:00:03", "user_id": "u2", "action": "checkout", "item_id": 120, "price": 9.5}',
            b'{"timestamp": "2025-01-01 00:00:04", "user_id": "u2", "action": "checkout", "item_id": "120", "price": "9.5"}']
    df = spark.createDataFrame([(m,) for m in msgs], "value binary")
    out = events.priced_events(df).collect()
    assert [tuple(r) for r in out] == [("2025-01-01 00:00:03", "u2", "checkout", 120, 9.5)]


def test_invalid_utf8_becomes_replacement_char(spark):
    df = spark.createDataFrame([(b"ok\xffx",), (b"",)], "value binary")
    got = [r[0] for r in df.select(events.decode_utf8(F.col("value"))).collect()]
    assert got == ["ok�x", ""]


def test_error_rate_alarm_edges(spark):
    ts = dt.datetime(2025, 1, 1)
    m = spark.createDataFrame([("f", ts, 100, 1), ("g", ts, 100, 2)],
                              "function_name string, window_start timestamp, invocations bigint, errors bigint")
    got = {r.function_name: (r.error_rate, r.breach) for r in error_rate_alarm(m).collect()}
    assert got == {"f": (1.0, False), "g": (2.0, True)}


def test_log_value_extraction(spark):
    logs = spark.createDataFrame([("The sum result is 12",), ("The sum result is -3.25 ok",), ("the sum result is 4",),
                                  ("The sum result is x",), (None,)], "log_message string")
    assert [r.sum_result for r in extract_log_values(logs).collect()] == [12.0, -3.25]


def test_tokenizer_keeps_edge_empties(spark):
    df = spark.createDataFrame([("Red fox!",)], "text string")
    assert text.tokenize(df).first().tokens == ["red", "fox", ""]


def test_keyword_substrings_are_case_sensitive(spark):
    df = spark.createDataFrame([(1, "It was Monday"), (2, "Day one")], "id int, sentence string")
    out = text.keyword_sentences(df, ["day"]).collect()
    assert [(r.keyword, r.id) for r in out] == [("day", 1)]


def test_cooccurrence_window(spark):
    df = spark.createDataFrame([("red the fox",), ("red 1 2 3 4 5 fox",)], "sentence string")
    got = {(r.word1, r.word2): r["count"] for r in text.word_cooccurrence(df).collect()}
    assert got == {("red", "fox"): 1}


def test_cooccurrence_equals_band_join(spark):
    sentences = spark.createDataFrame([(1, "the cat sat on the mat with the cat and a cat"),
                                       (2, "dogs 12 chase cats 7 dogs chase"), (3, "a"), (4, "")],
                                      "sid int, sentence string")
    words = text.positional_words(sentences, ["sid"])
    pairs = joins.band_self_join(words, ["sid"], "pos", 5, "word")
    via_join = {(r.word1, r.word2): r["count"] for r in
                pairs.groupBy(F.col("word1"), F.col("word2")).count().collect()}
    via_arrays = {(r.word1, r.word2): r["count"] for r in text.word_cooccurrence(sentences).collect()}
    assert via_join == via_arrays and via_join


def test_chapters_keep_only_long_headed_pieces(spark):
    heading1, heading2 = "Chapter I", "Chapter II"
    body1 = "x" * (1000 - len(heading1) - 2)  # heading, newline, body, newline: exactly 1,000
    body2 = "y" * (1001 - len(heading2) - 1)
    lines = ["Title", "Chapter I", "Chapter II", heading1, body1, heading2, body2]
    df = spark.createDataFrame([(7, i, t) for i, t in enumerate(lines)], "book_id long, line_no int, text string")
    out = text.split_chapters(df).collect()
    assert [(r.chapter_id, len(r.chapter_text)) for r in out] == [(0, 1001)]
    assert out[0].chapter_text == heading2 + "\n" + body2


def test_chapter_heading_mid_line_and_no_lexicon_hit(spark):
    long = "word " * 300
    lines = ["intro text Chapter IV " + long, "more " + long, "CHAPTER V and Chapter 12 are not headings"]
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(lines)], "book_id long, line_no int, text string")
    chapters = text.split_chapters(df)
    rows = chapters.collect()
    assert len(rows) == 1 and rows[0].chapter_text.startswith("Chapter IV ")
    assert rows[0].chapter_text.endswith("are not headings")
    assert text.chapter_sentiment(chapters).count() == 0


def test_chapter_ids_with_small_blocks(spark):
    lines = []
    for c in range(5):
        lines += [f"Chapter {'I' * (c + 1)}", "z" * 1200]
    df = spark.createDataFrame([(3, i, t) for i, t in enumerate(lines)], "book_id long, line_no int, text string")
    full = [(r.chapter_id, r.chapter_text) for r in text.split_chapters(df).orderBy("chapter_id").collect()]
    assert [c for c, _ in full] == [0, 1, 2, 3, 4]


def test_running_totals_across_blocks(spark):
    df = spark.createDataFrame([(k, i, i % 3) for k in ("a", "b", None) for i in range(50)], "k string, o int, v int")
    out = relational.running_totals(df, ["k"], "o", {"v": F.col("v")}, block_size=7).collect()
    for r in out:
        assert r.v_before == sum(i % 3 for i in range(r.o))
        assert r.v_total == sum(i % 3 for i in range(50))


def test_assign_ordinals_across_blocks(spark):
    df = spark.createDataFrame([(k, i * 3) for k in ("a", "b") for i in range(40)], "k string, o int")
    out = relational.assign_ordinals(df, ["k"], "o", name="n", block_size=8).collect()
    assert all(r.n == r.o // 3 for r in out)


def test_rule_verdicts_and_gate(spark):
    rows = [(1, 1, 1, "male", 30.0, 1.0, "S"), (1, 0, 1, "male", 30.0, 1.0, "X"), (2, 1, 3, "female", 100.0, 2.0, "Q"),
            (3, 0, 2, "male", 0.5, 3.0, "C"), (None, 0, 2, "male", 20.0, 3.0, "C")]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Pclass int, Sex string, Age double, "
                                     "Fare double, Embarked string")
    verdicts = {r.rule: (r.outcome, r.failed_rows) for r in quality.rule_outcomes(df).collect()}
    assert verdicts['ColumnValues "Age" between 0 and 100'] == ("Failed", 1)
    assert verdicts['ColumnValues "Embarked" in ["Q", "C", "S"]'] == ("Failed", 1)
    assert verdicts['IsComplete "PassengerID"'] == ("Failed", 1)
    assert verdicts['ColumnExists "Pclass"'] == ("Passed", 0)
    kept = sorted(r.PassengerId for r in quality.keep_passing_keys(df, quality.PASSENGER_RULES, "PassengerID").collect())
    assert kept == [3]
    rows_out = {r.Age: r.DataQualityRulesFail for r in quality.row_outcomes(df).collect()}
    assert rows_out[100.0] == ['ColumnValues "Age" between 0 and 100']


def test_missing_column_fails_every_row(spark):
    df = spark.createDataFrame([(1,), (2,)], "Survived int")
    verdicts = {r.rule: r.failed_rows for r in quality.rule_outcomes(df).collect()}
    assert verdicts['ColumnExists "Embarked"'] == 2 and verdicts['IsComplete "Age"'] == 2


def test_outcome_rate_rounding(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", None)], "age_groups string, Survived int")
    r = passengers.survival_by_age_band(df).first()
    assert (r.Survivors, r.Non_Survivors, r.Total_People, r.Survival_Rate) == (1, 1, 3, 0.3333)


def test_matrix_multiply(spark):
    a = spark.createDataFrame([(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4)], "i int, k int, v int")
    b = spark.createDataFrame([(0, 0, 5), (0, 1, 6), (1, 0, 7), (1, 1, 8)], "k int, j int, v int")
    got = {(r.i, r.j): r.v for r in joins.matrix_multiply(a, b).collect()}
    assert got == {(0, 0): 19, (0, 1): 22, (1, 0): 43, (1, 1): 50}
    big = spark.createDataFrame([(0, 0, 2**40), (0, 1, 2**40)], "i int, k int, v long")
    bigger = spark.createDataFrame([(0, 0, 2**40), (1, 0, 2**40)], "k int, j int, v long")
    with pytest.raises(Exception):
        joins.matrix_multiply(big, bigger).collect()
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")  # products wrap silently here; the check must catch it
    try:
        with pytest.raises(Exception, match="64-bit"):
            joins.matrix_multiply(big, bigger).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_broadcast_lookup_equals_shuffled_join(spark):
    big = spark.createDataFrame([(str(i), f"c{i}") for i in range(20)] + [(None, "x")], "ResponseId string, Country string")
    small = spark.createDataFrame([("1", "A"), ("2", "B"), ("01", "C")], "ResponseId string, lookup_country string")
    a = sorted(tuple(r) for r in joins.inner_join(big, small, "ResponseId").collect())
    b = sorted(tuple(r) for r in joins.broadcast_lookup(big, small, "ResponseId").collect())
    assert a == b == [("1", "c1", "A"), ("2", "c2", "B")]
    dup = spark.createDataFrame([("1", "A"), ("1", "B")], "ResponseId string, lookup_country string")
    with pytest.raises(ValueError):
        joins.broadcast_lookup(big, dup, "ResponseId")


def test_first_rows_sorts_ids_as_text(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",)], "ResponseId string")
    assert [r[0] for r in relational.first_rows(df, 2, ["ResponseId"]).collect()] == ["1", "10"]
    assert relational.first_rows(df, 0, ["ResponseId"]).count() == 0


def test_repeat_rows_keeps_nulls(spark):
    df = spark.createDataFrame([("1", None), ("2", "x")], "ResponseId string, Country string")
    assert relational.repeat_rows(df, "Country", 3, keep=["ResponseId"]).count() == 6
    nested = relational.repeat_rows(df, "Country", 2, flatten=False, keep=["ResponseId"]).collect()
    assert sorted((r.ResponseId, tuple(r.Country)) for r in nested) == [("1", (None, None)), ("2", ("x", "x"))]


def test_observed_count_equals_filtered_count(spark, tmp_path):
    df = spark.createDataFrame([(v,) for v in (1.0, 200000.0, None, 100000.0, 100001.0)], "ConvertedCompYearly double")
    observed, obs = relational.observe_count(df, F.col("ConvertedCompYearly") > 100000, "n")
    observed.write.parquet(str(tmp_path / "copy"))
    assert obs.get["n"] == relational.count_where(df, F.col("ConvertedCompYearly") > 100000).first()[0] == 2


def test_dedupe_keeps_one_whole_row(spark):
    df = spark.createDataFrame([("a", 1, 3.0, "x"), ("a", 1, 2.0, "y"), ("b", 1, 5.0, "z")],
                               "k string, y int, v double, n string")
    got = sorted(tuple(r) for r in relational.dedupe_by_key(df, ["k", "y"]).collect())
    assert got == [("a", 1, 2.0, "y"), ("b", 1, 5.0, "z")]


def test_user_edits(spark):
    snap = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (5, "c", 30)], "id long, name string, age int")
    req = spark.createDataFrame(
        [(1, "update", (1, "a2", None)), (2, "update", (9, "ghost", 1)), (3, "delete", (2, None, None)),
         (4, "update", (2, "late", 5)), (5, "insert", (None, "new", 40)), (6, "UPDATE", (1, "no", 0)),
         (7, "delete", (None, None, None)), (8, "insert", None), (9, "insert", (1, "n2", None))],
        "request_id long, action string, payload struct<id long, name string, age int>")
    updated = sorted(tuple(r) for r in table_edits.update_rows(snap, req).collect())
    assert updated == [(1, "a2", None), (2, "late", 5), (5, "c", 30)]
    assert sorted(r.id for r in table_edits.delete_rows(snap, req).collect()) == [1, 5]
    applied = sorted(tuple(r) for r in table_edits.apply_requests(snap, req, high_water_mark=100).collect())
    assert applied[:2] == [(1, "a2", None), (5, "c", 30)]
    new = applied[2:]
    assert [(n, a) for _, n, a in new] == [("new", 40), ("n2", None)]
    assert all(i > 100 for i, _, _ in new) and new[0][0] < new[1][0]


def test_categorize_plain_columns(spark):
    df = spark.createDataFrame([(" 249 ",), ("abc",), ("99",), (None,), ("+500",)], "item_id string")
    assert [r.category for r in events.categorize_items(df).collect()] == \
        ["Clothing", "Other", "Books", "Other", "Electronics"]
    nums = spark.createDataFrame([(249.9,), (750.0,), (None,)], "item_id double")
    assert [r.category for r in events.categorize_items(nums).collect()] == ["Clothing", "Books", "Other"]


def test_sql_over_views_and_inline_table(spark):
    from lakemill.sources.files import inline_table, sql_over_views

    lookup = inline_table(spark, [("1", "A"), ("2", "B")], "id string, name string")
    facts = spark.createDataFrame([("1", 5.0), ("1", 7.0), ("3", 1.0)], "id string, v double")
    out = sql_over_views(spark, "SELECT l.name, AVG(f.v) AS m FROM facts f JOIN lookup l USING (id) GROUP BY l.name",
                         facts=facts, lookup=lookup)
    assert [tuple(r) for r in out.collect()] == [("A", 6.0)]


def test_text_lines_with_numbers(spark, tmp_path):
    path = tmp_path / "book.txt"
    path.write_text("first line\n\nthird line")
    rows = read_lines(spark, str(path))
    assert [(r.line_no, r.text) for r in rows] == [(0, "first line"), (1, ""), (2, "third line")]


def read_lines(spark, path):
    from lakemill.sources.files import read_text_lines

    return read_text_lines(spark, path, line_numbers=True).orderBy("line_no").collect()


def _regex_chapters(lines_by_book, min_chars=1000):
    import re

    out = {}
    for book, lines in lines_by_book.items():
        txt = "\n".join(lines)
        cuts = [0] + [m.start() for m in re.finditer(r"Chapter[ \t\n\x0b\f\r]+[IVX]+", txt)] + [len(txt)]
        pieces = [txt[a:b] for a, b in zip(cuts, cuts[1:]) if txt[a:b]]
        kept = [p for p in pieces if re.match(r"Chapter[ \t\n\x0b\f\r]+[IVX]+", p) and len(p) > min_chars]
        out.update({(book, i): p for i, p in enumerate(kept)})
    return out


@pytest.mark.parametrize("block_size", [1, 2, 3, 1 << 16])
def test_chapters_with_headings_across_lines(spark, block_size):
    import random

    rng = random.Random(7)
    # Made-up book lines for the test: prose, blank lines, and "Chapter" at line ends.
    words = ["the", "road", "went", "on", "Chapter", "I", "VI", "X", "day", "   ", "Chapter II", "and"]
    books = {}
    for book in range(4):
        lines = []
        for _ in range(60):
            kind = rng.random()
            if kind < 0.15:
                lines.append("")
            elif kind < 0.3:
                lines.append(" ".join(rng.choice(words) for _ in range(rng.randint(1, 6))) + " Chapter")
            elif kind < 0.4:
                lines.append(rng.choice(["I went home", "  IV", "X marks", "Victory", "and then"]))
            elif kind < 0.45:
                lines.append("   \t")
            else:
                lines.append(" ".join(rng.choice(words) for _ in range(rng.randint(5, 40))))
        books[book] = lines
    df = spark.createDataFrame([(b, i, t) for b, ls in books.items() for i, t in enumerate(ls)],
                               "book_id long, line_no int, text string")
    got = {(r.book_id, r.chapter_id): r.chapter_text
           for r in text.split_chapters(df, min_chars=40, block_size=block_size).collect()}
    want = _regex_chapters(books, min_chars=40)
    assert got == want and len(want) > 10


def test_records_hold_one_whole_json_object(spark):
    """Made-up records, some with text after the object."""
    texts = {'{"item_id":1}': "Books", ' {"item_id":100} ': "Clothing", '{"item_id":1} xyz': None, '{"item_id":1}{"item_id":2}': None,
             '{"item_id":1},{"item_id":2}': None, '{"item_id":1},5]': None, "": None, "[1]": None,
             '{"item_id":99999999999999999999}': "Books", '{"item_id":"99999999999999999999"}': "Books", '{"item_id":"1e3"}': "Other"}
    rows = [(t, base64.b64encode(t.encode()).decode()) for t in texts]
    got = events.enrich_records(spark.createDataFrame(rows, "recordId string, data string")).collect()
    assert {r.recordId: json.loads(base64.b64decode(r.data))["category"] if r.result == "Ok" else None for r in got} == texts


def test_apostrophe_counts_only_at_the_very_start(spark):
    cells = {"'1.5": 1.5, " '1.5": None, "' 1.5 ": 1.5, "''1": None, " 2 ": 2.0}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.v for r in df.select("c", clean_numeric_text(F.col("c")).alias("v")).collect()} == cells


def test_lookup_keys_are_checked_at_any_size(spark):
    big, small = spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    for limit in (1, 10):
        with pytest.raises(ValueError):
            joins.broadcast_lookup(big, small, "k", max_rows=limit)


@pytest.mark.parametrize("named", [2**63 - 1, 4, 5, 6, 8])
def test_new_ids_are_named_by_no_request(spark, named):
    snapshot = spark.createDataFrame([(1, "a", 1), (3, "b", 2)], "id long, name string, age int")
    rows = [(10, "insert", (None, "n1", 1)), (12, "insert", (None, "n2", 2)), (13, "update", (named, "x", 0)), (14, "delete", (named, None, None)),
            (15, "update", (7, "x", 0)), (16, "update", (2**63 - 1, "x", 0))]
    requests = spark.createDataFrame(rows, "request_id long, action string, payload struct<id long, name string, age int>")
    got = sorted(table_edits.apply_requests(snapshot, requests).collect())
    assert [r.name for r in got] == ["a", "b", "n1", "n2"]
    new = [r.id for r in got[2:]]
    assert 3 < new[0] < new[1] < 20 and not {named, 7} & set(new)


def test_one_insert_beside_the_largest_id(spark):
    snapshot = spark.createDataFrame([], "id long, name string, age int")
    rows = [(1, "insert", (1, "n", 1)), (2, "update", (2**63 - 1, "x", 0))]
    requests = spark.createDataFrame(rows, "request_id long, action string, payload struct<id long, name string, age int>")
    assert [tuple(r) for r in table_edits.apply_requests(snapshot, requests).collect()] == [(2, "n", 1)]


def test_next_row_across_blocks(spark):
    rows = [(k, i, i * 10 if i % 7 else None) for k, step in (("a", 1), ("b", 9), (None, 30)) for i in range(0, 60, step)]
    table = spark.createDataFrame(rows, "k string, i long, v int").repartition(4)
    for size in (1, 8, 1000):
        got = {(r.k, r.i): r.next for r in relational.with_next(table, ["k"], "i", "v", block_size=size).collect()}
        assert got == {a[:2]: b[2] if a[0] == b[0] else None for a, b in zip(rows, [*rows[1:], ("", 0, 0)])}


def test_project_and_sort(spark):
    df = spark.createDataFrame([(2, "b", 0), (1, None, 1), (1, "a", 2)], "x int, y string, z int")
    assert relational.project(df, ["y", "x"], {"x": "n"}).columns == ["y", "n"]
    assert [r.z for r in relational.sort_rows(df, ["x", F.desc_nulls_last("y")]).collect()] == [2, 1, 0]


def test_chapters_of_one_book_spread_over_tasks(spark):
    lines = [(1, i, f"Chapter {'X' * (1 + i // 2)}" if i % 2 == 0 else f"{i} " + "word " * 300) for i in range(80)]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        chapters = text.split_chapters(spark.createDataFrame(lines, "book_id long, line_no int, text string"))
        got = chapters.select("chapter_id", F.substring_index("chapter_text", " ", 3).alias("start"), F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.chapter_id for r in got) == list(range(40)) and len({r.task for r in got}) > 1
    assert all(r.start.split("\n")[1].startswith(str(2 * r.chapter_id + 1)) for r in got)
