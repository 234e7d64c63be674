"""Queries without a SQL statement of their result, checked against plain-Python versions over
the same tables."""

import base64
import binascii
import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from lakemill.functions.text import english_stop_words
from lakemill.plans import events, metrics, text, trips

SIZES = ["sf0.01", "odd"]


def _table(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _tables(data_root, which):
    path = os.path.join(data_root, which)
    if not os.path.isdir(path):
        pytest.skip(f"{which} tables are not present")
    return path


# ---- records -----------------------------------------------------------------------------------

class _DupKey(Exception):
    pass


def _val(v):
    """A decoded JSON value in a form where equal numbers compare equal (40 and 40.0)."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return ("v", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("j", json.dumps(v, sort_keys=True))


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _DupKey()
    return dict(pairs)


def _decode_record(data):
    try:
        raw = base64.b64decode(data, validate=True)
        obj = json.loads(raw.decode("utf-8"), object_pairs_hook=_no_dupes)
    except (binascii.Error, ValueError, UnicodeDecodeError, _DupKey):
        return None
    return obj if isinstance(obj, dict) else None


def _category(item):
    if item is None:
        return "Other"
    if isinstance(item, bool):
        v = int(item)
    elif isinstance(item, (int, float)):
        v = int(item)
    elif isinstance(item, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", item):
        v = int(item)
    else:
        return "Other"
    if 100 <= v < 250:
        return "Clothing"
    if 250 <= v < 500:
        return "Instruments"
    if 500 <= v < 750:
        return "Electronics"
    return "Books"


@pytest.mark.parametrize("which", SIZES)
def test_enrich_and_route_records(spark, data_root, which):
    tables = _tables(data_root, which)
    want_ok, want_failed = collections.Counter(), collections.Counter()
    for r in _table(tables, "delivery_records"):
        obj = _decode_record(r["data"])
        if obj is None:
            want_failed[(r["recordId"], r["data"])] += 1
        else:
            out = (r["recordId"], _val(obj.get("user_id")), _val(obj.get("item_id")),
                   _val(obj.get("price")), _category(obj.get("item_id")))
            want_ok[out] += 1
    got_ok, got_failed = collections.Counter(), collections.Counter()
    for r in events.enrich_delivery_records(spark, tables).collect():
        if r.result == "Ok":
            obj = json.loads(base64.b64decode(r.data))
            assert set(obj) == {"user_id", "item_id", "price", "category"}
            got_ok[(r.recordId, _val(obj["user_id"]), _val(obj["item_id"]),
                    _val(obj["price"]), obj["category"])] += 1
        else:
            assert r.result == "ProcessingFailed"
            got_failed[(r.recordId, r.data)] += 1
    assert got_ok == want_ok
    assert got_failed == want_failed
    routed = collections.Counter((r.recordId, r.data) for r in events.route_failed_records(spark, tables).collect())
    assert routed == want_failed


# ---- clicks ------------------------------------------------------------------------------------

def _parse_click(value):
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes)
    except (ValueError, _DupKey):
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None, None)

    def text_of(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    uid = obj.get("user_id")
    if isinstance(uid, bool):
        uid = "true" if uid else "false"
    elif uid is not None and not isinstance(uid, str):
        uid = json.dumps(uid) if isinstance(uid, (dict, list)) else str(uid)
    item = obj.get("item_id")
    item = item if isinstance(item, int) and not isinstance(item, bool) and -2**31 <= item < 2**31 else None
    price = obj.get("price")
    price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
    return (text_of("timestamp"), uid, text_of("action"), item, price)


@pytest.mark.parametrize("which", SIZES)
def test_clickstream_to_parquet(spark, data_root, which):
    tables = _tables(data_root, which)
    want = collections.Counter()
    for r in _table(tables, "click_messages"):
        p = _parse_click(r["value"])
        if p[4] is not None:
            want[p] += 1
    got = collections.Counter(tuple(r) for r in events.clickstream_to_parquet(spark, tables).collect())
    assert got == want and sum(want.values()) > 0


@pytest.mark.parametrize("which", SIZES)
def test_decode_click_messages(spark, data_root, which):
    tables = _tables(data_root, which)
    want = {(r["partition"], r["offset"]): r["value"].decode("utf-8", errors="replace")
            for r in _table(tables, "click_messages")}
    got = {(r.partition, r.offset): r.text for r in events.decode_click_messages(spark, tables).collect()}
    assert got == want


def _hour_of(ts_text):
    if ts_text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts_text):
        return None
    try:
        t = dt.datetime.strptime(ts_text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(minute=0, second=0)


@pytest.mark.parametrize("which", SIZES)
def test_hourly_click_reports(spark, data_root, which):
    tables = _tables(data_root, which)
    by_action, by_category, users_by_day = {}, {}, collections.defaultdict(set)
    for r in _table(tables, "click_messages"):
        ts, uid, action, item, price = _parse_click(r["value"])
        hour = _hour_of(ts)
        if hour is None:
            continue
        if uid is not None:
            users_by_day[hour.date()].add(uid)
        if action is not None:
            e, rev = by_action.get((hour, action), (0, None))
            by_action[(hour, action)] = (e + 1, rev if price is None else (rev or 0.0) + price)
        if price is not None:
            cat = _category(item)
            e, rev = by_category.get((hour, cat), (0, 0.0))
            by_category[(hour, cat)] = (e + 1, rev + price)
    got = {(r.window_start, r.action): (r.events, r.revenue) for r in events.hourly_action_counts(spark, tables).collect()}
    assert got.keys() == by_action.keys()
    for k, (e, rev) in by_action.items():
        assert got[k][0] == e and (rev is None) == (got[k][1] is None)
        if rev is not None:
            assert got[k][1] == pytest.approx(rev)
    got = {(r.window_start, r.category): (r.events, r.revenue)
           for r in events.hourly_category_revenue(spark, tables).collect()}
    assert got.keys() == by_category.keys()
    for k, (e, rev) in by_category.items():
        assert got[k][0] == e and got[k][1] == pytest.approx(rev)
    approx = {r.day: r.users for r in events.daily_distinct_users_approx(spark, tables).collect()}
    assert approx.keys() == users_by_day.keys()
    errors = [abs(approx[d] - len(u)) / len(u) for d, u in users_by_day.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("which", SIZES)
def test_publish_click_events(spark, data_root, which):
    tables = _tables(data_root, which)
    want = collections.Counter()
    for r in _table(tables, "click_messages"):
        ts, uid, action, item, price = _parse_click(r["value"])
        if price is not None:
            want[(uid, ts, uid, action, item, price)] += 1
    got = collections.Counter()
    for r in events.publish_click_events(spark, tables).collect():
        v = json.loads(r.value)
        assert set(v) == {"timestamp", "user_id", "action", "item_id", "price"}
        got[(r.key, v["timestamp"], v["user_id"], v["action"], v["item_id"], v["price"])] += 1
    assert got == want


@pytest.mark.parametrize("which", SIZES)
def test_deliver_enriched_records(spark, data_root, which):
    tables = _tables(data_root, which)
    want = collections.Counter()
    for r in _table(tables, "delivery_records"):
        obj = _decode_record(r["data"])
        if obj is None:
            continue

        def raw(k):
            v = obj.get(k)
            return None if v is None else _val(v)

        uid = obj.get("user_id")
        uid = None if uid is None else (uid if isinstance(uid, str) else json.dumps(uid))
        want[(uid, raw("item_id"), _category(obj.get("item_id")), raw("price"))] += 1
    got = collections.Counter()
    for r in events.deliver_enriched_records(spark, tables).collect():
        got[(r.user_id, None if r.item_id is None else _val(json.loads(r.item_id)), r.category,
             None if r.price is None else _val(json.loads(r.price)))] += 1
    assert got == want


# ---- words -------------------------------------------------------------------------------------

def _tokens(s):
    return re.split(r" +", re.sub(r"[^a-zA-Z0-9]", " ", s).lower())


@pytest.mark.parametrize("which", SIZES)
def test_word_statistics(spark, data_root, which):
    tables = _tables(data_root, which)
    stops = set(english_stop_words())
    assert len(stops) == 181 and {"s", "t", "don"} <= stops
    counts = collections.Counter()
    pairs = collections.Counter()
    for r in _table(tables, "book_lines"):
        counts.update(w for w in _tokens(r["text"]) if w not in stops and re.fullmatch("[a-z]+", w))
        for sentence in re.split(r"[.?!][ \t\n\x0b\f\r]+", r["text"]):
            if sentence == "":
                continue
            toks = [w for w in _tokens(sentence) if w not in stops]
            for p, w1 in enumerate(toks):
                for q in range(p + 1, min(p + 6, len(toks))):
                    if re.fullmatch("[a-z]+", w1) and re.fullmatch("[a-z]+", toks[q]):
                        pairs[(w1, toks[q])] += 1
    got = {r.word: r["count"] for r in text.word_frequencies(spark, tables).collect()}
    assert got == dict(counts)
    top = [(r.word, r["count"]) for r in text.top_words(spark, tables).collect()]
    assert top == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    mean = text.mean_word_length(spark, tables).first()[0]
    total = sum(counts.values())
    assert mean == pytest.approx(sum(len(w) * c for w, c in counts.items()) / total)
    hist = collections.Counter()
    for w, c in counts.items():
        hist[len(w)] += c
    assert {r.word_length: r["count"] for r in text.word_length_histogram(spark, tables).collect()} == dict(hist)
    got_pairs = {(r.word1, r.word2): r["count"] for r in text.word_cooccurrence(spark, tables).collect()}
    assert got_pairs == dict(pairs)


@pytest.mark.parametrize("which", SIZES)
def test_positional_words(spark, data_root, which):
    tables = _tables(data_root, which)
    stops = set(english_stop_words())
    want = collections.Counter()
    for r in _table(tables, "book_lines"):
        for no, sentence in enumerate(re.split(r"[.?!][ \t\n\x0b\f\r]+", r["text"])):
            if sentence == "":
                continue
            toks = [w for w in _tokens(sentence) if w not in stops]
            for pos, w in enumerate(toks):
                if re.fullmatch("[a-z]+", w):
                    want[(r["book_id"], r["line_no"], no, pos, w)] += 1
    got = collections.Counter(tuple(r) for r in text.positional_words(spark, tables).collect())
    assert got == want and want


@pytest.mark.parametrize("which", SIZES)
def test_chapter_stopword_ratio(spark, data_root, which):
    tables = _tables(data_root, which)
    stops = set(english_stop_words())
    chapters = text.book_chapters(spark, tables).collect()
    want = {}
    for c in chapters:
        toks = _tokens(c.chapter_text)
        n = sum(t in stops for t in toks)
        want[(c.book_id, c.chapter_id)] = (len(toks), n, n / len(toks))
    got = {(r.book_id, r.chapter_id): (r.total_word_count, r.stop_word_count, r.stop_word_ratio)
           for r in text.chapter_stopword_ratio(spark, tables).collect()}
    assert got.keys() == want.keys() and got
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2])


# ---- sketches ----------------------------------------------------------------------------------

def _rank_ok(values, q, p, eps=0.01):
    """q must be an input value whose rank (some position of it in sorted order) is within eps*n of p*n."""
    s = sorted(values)
    n = len(s)
    lo = next(i for i, v in enumerate(s) if v == q) + 1
    hi = max(i for i, v in enumerate(s) if v == q) + 1
    target = p * n
    return lo - eps * n - 1 <= target <= hi + eps * n


@pytest.mark.parametrize("which", SIZES)
def test_trip_quantiles(spark, data_root, which):
    tables = _tables(data_root, which)
    cleaned = trips.clean_trips(spark, tables).select("PULocationID", "pickup_date", "total_amount").collect()
    totals = [r.total_amount for r in cleaned if r.total_amount is not None]
    q = trips.fare_quartiles(spark, tables).first()
    assert _rank_ok(totals, q.q1, 0.25) and _rank_ok(totals, q.q3, 0.75)
    iqr = q.q3 - q.q1
    flags = trips.fare_anomalies(spark, tables).collect()
    assert len(flags) == len(cleaned)
    for r in flags:
        if r.total_amount is None:
            assert r.amount_anomalies is None
        else:
            assert r.amount_anomalies == (r.total_amount < q.q1 - 1.5 * iqr or r.total_amount > q.q3 + 1.5 * iqr)
    groups = collections.defaultdict(list)
    counts = collections.Counter()
    for r in cleaned:
        counts[(r.PULocationID, r.pickup_date)] += 1
        if r.total_amount is not None:
            groups[(r.PULocationID, r.pickup_date)].append(r.total_amount)
    med = {(r.PULocationID, r.pickup_date): r for r in trips.zone_fare_medians_approx(spark, tables).collect()}
    assert med.keys() == groups.keys()
    for k, vals in groups.items():
        assert med[k].trip_count == counts[k]
        assert _rank_ok(vals, med[k].median_total, 0.5)


@pytest.mark.parametrize("which", SIZES)
def test_duration_percentiles(spark, data_root, which):
    tables = _tables(data_root, which)
    groups, calls = collections.defaultdict(list), collections.Counter()
    for r in _table(tables, "function_invocations"):
        k = (r["function_name"], r["start_time"].astimezone(dt.timezone.utc).date())
        calls[k] += 1
        if r["duration_ms"] is not None:
            groups[k].append(r["duration_ms"])
    got = {(r.function_name, r.day): r for r in metrics.duration_percentiles_approx(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        assert got[k].calls == calls[k]
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, got[k][name], p)


# ---- user table --------------------------------------------------------------------------------

def _replay(snapshot, requests):
    """Apply requests one at a time, the way a request handler would."""
    table = {r["id"]: (r["name"], r["age"]) for r in snapshot}
    next_id = max(list(table) + [p["payload"]["id"] for p in requests if p["payload"] and p["payload"]["id"]] + [0])
    inserted = []
    for r in sorted(requests, key=lambda r: r["request_id"]):
        p = r["payload"]
        if p is None:
            continue
        if r["action"] == "insert":
            next_id += 1
            table[("new", r["request_id"])] = (p["name"], p["age"])
            inserted.append(r["request_id"])
        elif r["action"] == "update" and p["id"] in table:
            table[p["id"]] = (p["name"], p["age"])
        elif r["action"] == "delete" and p["id"] in table:
            del table[p["id"]]
    return table


def _histories(snapshot, requests):
    """Versions as (id or None if new, request, name, age, from, to), one request at a time."""
    closed, live = [], {r["id"]: (None, r["name"], r["age"], None) for r in snapshot}
    new = []
    for r in sorted(requests, key=lambda r: r["request_id"]):
        p = r["payload"]
        if p is None:
            continue
        version = (r["request_id"], p["name"], p["age"], r["received_at"])
        if r["action"] == "insert":
            new.append((None, *version, None))
        elif r["action"] in ("update", "delete") and p["id"] in live:
            closed.append((p["id"], *live.pop(p["id"]), r["received_at"]))
            if r["action"] == "update":
                live[p["id"]] = version
    return collections.Counter(closed + new + [(i, *v, None) for i, v in live.items()])
