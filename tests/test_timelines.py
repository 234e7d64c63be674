"""Runs, peaks and looks back in time, against plain Python."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakemill.operators import events as click_ops
from lakemill.operators import timelines
from lakemill.plans import events, trips
from tests.test_brute_force import SIZES, _parse_click, _table, _tables

T0 = dt.datetime(2025, 1, 1, 10)
HOUR = dt.timedelta(hours=1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def plain_sessions(times, gap):
    """Lists of the positions of ``times`` that belong together."""
    runs = []
    for i in sorted(range(len(times)), key=lambda i: times[i]):
        if runs and times[i] - times[runs[-1][-1]] <= gap:
            runs[-1].append(i)
        else:
            runs.append([i])
    return runs


def test_a_run_goes_on_at_exactly_the_gap(spark):
    rows = [("a", at(0)), ("a", at(30)), ("a", at(61)), (None, at(5)), (None, at(4)), ("a", None)]
    got = timelines.merge_runs(spark.createDataFrame(rows, "user string, ts timestamp"), ["user"], "ts", 1800, {"n": F.lit(1)})
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("a", at(0), at(30), 2), ("a", at(61), at(61), 1), (None, at(4), at(5), 2)], key=str)


def test_runs_equal_a_walk_over_all_rows(spark):
    rng = random.Random(8)
    rows = [(rng.choice("aab"), dt.datetime(1969, 12, 31, 20) + dt.timedelta(microseconds=rng.randrange(9 * 3600 * 10**6)), rng.choice([None, 1.5, 4.0]))
            for _ in range(600)]
    got = timelines.merge_runs(spark.createDataFrame(rows, "k string, ts timestamp, v double").repartition(5), ["k"], "ts", 60, {"n": F.lit(1), "v": F.col("v")}, {"top": F.col("v")})
    want = []
    for key in "ab":
        mine = [r for r in rows if r[0] == key]
        for run in plain_sessions([r[1] for r in mine], dt.timedelta(minutes=1)):
            values = [mine[i][2] for i in run if mine[i][2] is not None]
            want.append((key, mine[run[0]][1], mine[run[-1]][1], len(run), sum(values) if values else None, max(values, default=None)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", SIZES)
def test_user_sessions(spark, data_root, which):
    tables = _tables(data_root, which)
    by_user = collections.defaultdict(list)
    for value in {r["value"] for r in _table(tables, "click_messages")}:
        text, user, action, _, price = _parse_click(value)
        try:
            time = dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if user is not None and len(text) == 19:
            by_user[user].append((time, action, price))
    want = {}
    for user, clicks in by_user.items():
        for run in plain_sessions([c[0] for c in clicks], dt.timedelta(minutes=30)):
            paid = [clicks[i][2] for i in run if clicks[i][1] == "checkout"]
            known = [p for p in paid if p is not None]
            want[user, clicks[run[0]][0]] = (clicks[run[-1]][0], len(run), len(paid), pytest.approx(sum(known)) if known else None)
    got = {(r.user_id, r.session_start): (r.session_end, r.events, r.checkouts, r.spent) for r in events.user_sessions(spark, tables).collect()}
    assert want and got == want


def plain_peaks(trips):
    """For each hour, the count right after every change within it and at its start."""
    trips = [(a, b) for a, b in trips if a and b and b > a]
    changes = collections.Counter()
    for a, b in trips:
        changes[a] += 1
        changes[b] -= 1
    hours = {}
    for a, b in trips:
        h = a.replace(minute=0, second=0, microsecond=0)
        while h < b:
            changes[h] += 0
            h += HOUR
    running = 0
    for moment in sorted(changes):
        running += changes[moment]
        h = moment.replace(minute=0, second=0, microsecond=0)
        if running > hours.get(h, (0, None))[0]:
            hours[h] = running, moment
    return hours


def test_trips_carried_over_idle_hours(spark):
    rows = [(at(10), at(65)), (at(50), at(80)), (at(300), at(601)), (at(301), at(420)), (at(5), at(5)), (at(9), at(2)), (None, at(1)), (at(3000), at(3060))]
    got = timelines.peak_concurrency(spark.createDataFrame(rows, "a timestamp, b timestamp"), "a", "b")
    found = {r.hour_start: (r.peak, r.peak_time) for r in got.collect()}
    assert found == plain_peaks(rows)
    assert found[T0] == (2, at(50)) and found[at(60)] == (2, at(60)) and found[at(480)] == (1, at(480)) and found[at(600)] == (1, at(600))


@pytest.mark.parametrize("which", SIZES)
def test_peak_trips_in_progress(spark, data_root, which):
    tables = _tables(data_root, which)
    plain = lambda t: t and t.replace(tzinfo=None)
    rows = [(plain(r["tpep_pickup_datetime"]), plain(r["tpep_dropoff_datetime"])) for r in _table(tables, "trips")
            if r["trip_distance"] is not None and r["trip_distance"] >= 0]
    got = {r.hour_start: (r.peak_trips, r.peak_time) for r in trips.peak_trips_in_progress(spark, tables).collect()}
    assert got and got == plain_peaks(rows)


def test_looking_back_follows_the_calendar(spark):
    rows = [("a", 1, 10.0), ("a", 7, 20.0), ("a", 8, 40.0), ("a", 20, None), ("a", 27, 1.0), ("b", 8, 5.0), ("b", None, 1.0)]
    got = timelines.look_back(spark.createDataFrame(rows, "k string, day int, v double"), ["k"], F.col("day"), {"week": ("v", 0, 6), "before": ("v", 7, 7)})
    assert sorted(map(tuple, got.collect())) == [("a", 1, 10.0, 10.0, None), ("a", 7, 20.0, 30.0, None), ("a", 8, 40.0, 60.0, 10.0), ("a", 20, None, None, None),
                                                 ("a", 27, 1.0, 1.0, None), ("b", 8, 5.0, 5.0, None)]


def test_copies_of_messages_count_once_without_a_shuffle_of_their_own(spark):
    # made-up clicks: copies, messages that differ only in a field that sessions don't use, and odd ones
    click = '{"timestamp": "2025-01-01 10:00:00", "user_id": "u", "session_id": "%s", "action": "checkout", "price": 2.5}'
    texts = [click % "s", click % "s", click % "t", '{"timestamp": "2025-01-01 10:00:00", "user_id": "u"}', '{"timestamp": "2025-01-01 10:30:00", "user_id": "u", "action": "checkout"}',
             '{"timestamp": "2025-01-01 10:00:00", "user_id": null}', '{"timestamp": "10:00", "user_id": "u"}', "{", "", None, None]
    messages = spark.createDataFrame([(None if t is None else bytearray(t.encode()),) for t in texts], "value binary").repartition(3)
    got = click_ops.user_sessions(messages)
    plan = click_ops.user_sessions(messages.coalesce(2))._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in got.collect()] == [("u", T0, at(30), 4, 3, 5.0)]
    assert plan.count("Exchange hashpartitioning") == 2
    assert click_ops.user_sessions(messages.limit(0)).count() == 0


def test_equal_rows_count_once_if_asked(spark):
    rows = [("a", at(0), 1), ("a", at(0), 1), ("a", at(0), None), ("a", at(0), None), (None, at(0), 1), (None, at(0), 1), ("a", None, 1)]
    df = spark.createDataFrame(rows, "user string, ts timestamp, v int")
    runs = lambda **more: sorted(((r.user, r.n, r.v) for r in timelines.merge_runs(df, ["user"], "ts", 60, {"n": F.lit(1), "v": F.col("v")}, **more).collect()), key=str)
    assert runs(distinct=True) == [("a", 2, 1), (None, 1, 1)] and runs() == [("a", 4, 2), (None, 2, 2)]
