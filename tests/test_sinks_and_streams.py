"""Sinks read back what they wrote; reruns and restarts neither lose nor repeat rows."""

import datetime as dt
import math
import os
import subprocess
import sys
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakemill.operators import events as event_ops
from lakemill.operators.trips import TRIP_SCHEMA
from lakemill.plans import indicators, passengers, trip_tables, trips
from lakemill.sources import catalog
from lakemill.sources.files import read_csv_partitioned, write_csv_partitioned
from lakemill.sources.incremental import ingest_new_files, progress_path
from lakemill.streaming import clicks
from lakemill.streaming.sources import read_event_stream
from tests.compare import assert_same_rows, rows_of_spark


def _trip_rows(n, day=1):
    t = dt.datetime(2025, 1, day, 8, 0)
    return [(1, t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i + 9), 1, 1.0 + i, 132, 7, 10.0, 12.0, 0.75)
            for i in range(n)]


def test_incremental_ingest_takes_each_file_once(spark, tmp_path):
    src, target = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(_trip_rows(5), TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/a")
    assert ingest_new_files(spark, src, TRIP_SCHEMA, target).count() == 5
    spark.createDataFrame(_trip_rows(5, 2), TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    assert ingest_new_files(spark, src, TRIP_SCHEMA, target).count() == 10
    assert ingest_new_files(spark, src, TRIP_SCHEMA, target).count() == 10
    assert os.path.isdir(progress_path(target))


def test_incremental_ingest_restart_after_a_stop(spark, tmp_path):
    src, target = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(3):
        rows = _trip_rows(4, i + 1) + _trip_rows(1, i + 1)  # a repeated row stays repeated
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/f{i}")
    assert ingest_new_files(spark, src, TRIP_SCHEMA, target, options={"maxFilesPerTrigger": "1"}).count() == 15
    # A stop after the last batch wrote its files but before it was committed: the commit record
    # of that batch is missing, so the restart replays it.
    commits = os.path.join(progress_path(target), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    assert ingest_new_files(spark, src, TRIP_SCHEMA, target).count() == 15
    spark.createDataFrame(_trip_rows(2, 9), TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/f9")
    assert ingest_new_files(spark, src, TRIP_SCHEMA, target).count() == 17


def test_partitioned_csv_round_trip_of_awkward_values(spark, tmp_path):
    names = ["GDP, current US$", "Growth 100% / year", "a=b?c", "plain"]
    df = spark.createDataFrame([(n, 2000 + i, float(i)) for i, n in enumerate(names)],
                               "indicator_name string, year int, value double")
    path = str(tmp_path / "csv")
    write_csv_partitioned(df, path, ["indicator_name", "year"], mode="overwrite")
    back = read_csv_partitioned(spark, path, "value double, indicator_name string, year int")
    assert sorted((r.indicator_name, r.year, r.value) for r in back.collect()) == \
        sorted((n, 2000 + i, float(i)) for i, n in enumerate(names))


def test_trip_reports_read_back_and_reruns(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    zones = os.path.join(sf001, "taxi_zones.parquet")
    trips.trip_reports_job(spark, sf001, zones, out, mode="overwrite", trips_glob="trips.parquet")
    expected = {
        "weekend_trips": trips.weekend_trips, "trip_distance_buckets": trips.trip_distance_buckets,
        "hourly_trip_totals": trips.hourly_trip_totals, "trip_endpoint_distance": trips.trip_endpoint_distance,
        "trip_duration_speed": trips.trip_duration_speed, "congestion_peak_hours": trips.congestion_peak_hours,
    }
    for name, query in expected.items():
        want = query(spark, sf001)
        got = trips.read_trip_report(spark, out, name).select(*want.columns)
        assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    flags = trips.read_trip_report(spark, out, "fare_anomalies")
    assert flags.count() == trips.clean_trips(spark, sf001).count()
    trips.trip_reports_job(spark, sf001, zones, out, mode="append", trips_glob="trips.parquet")
    assert trips.read_trip_report(spark, out, "weekend_trips").count() == expected["weekend_trips"](spark, sf001).count()
    trips.trip_reports_job(spark, sf001, zones, out, mode="append", incremental=False, trips_glob="trips.parquet")
    n = expected["weekend_trips"](spark, sf001).count()
    assert trips.read_trip_report(spark, out, "weekend_trips").count() == 2 * n
    trips.trip_reports_job(spark, sf001, zones, out, mode="overwrite", incremental=False, trips_glob="trips.parquet")
    assert trips.read_trip_report(spark, out, "weekend_trips").count() == n


def test_passenger_reports_write_each_table(spark, sf001, tmp_path):
    out = str(tmp_path / "p")
    raw = spark.read.parquet(os.path.join(sf001, "passengers.parquet"))
    banded = passengers.passenger_reports_job(spark, raw, out)
    assert banded.count() == passengers.passenger_age_bands(spark, sf001).count()
    back = spark.read.options(header=True, inferSchema=True).csv(f"{out}/survival_by_sex")
    want = passengers.survival_by_sex(spark, sf001)
    assert sorted(tuple(r) for r in back.select("Total", "Survivors").collect()) == \
        sorted(tuple(r) for r in want.select("Total", "Survivors").collect())
    passengers.clean_load(spark, raw, f"{out}/clean")
    assert spark.read.parquet(f"{out}/clean").count() == 2 * banded.count()


def test_indicator_series_written_by_name_and_year(spark, sf001, tmp_path):
    wide = spark.read.parquet(os.path.join(sf001, "indicators.parquet"))
    back = indicators.indicator_series_job(spark, wide, str(tmp_path / "series"))
    want = indicators.indicator_series_frame(wide)
    assert_same_rows(rows_of_spark(back), rows_of_spark(want.select(*back.columns)))


def test_catalog_registration_adds_and_reports(spark, sf001, tmp_path):
    path = str(tmp_path / "trips")
    trip_tables.write_trips_by_date(spark.read.parquet(os.path.join(sf001, "trips.parquet")), path)
    name = f"rides_{uuid.uuid4().hex[:8]}.trips"
    dates = sorted(d for d in os.listdir(path) if d.startswith("pickup_date="))
    excluded = dates[0]
    table = trip_tables.register_trip_table(spark, name, path, exclude=[excluded])
    total = spark.read.parquet(path).count()
    skipped = spark.read.parquet(f"{path}/{excluded}").count()
    assert table.count() == total - skipped
    pruned = trip_tables.scan_trips_by_date(spark, name, dates[1][12:], dates[2][12:])
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "pickup_date" in plan
    assert pruned.count() == sum(spark.read.parquet(f"{path}/{d}").count() for d in dates[1:3])
    extra = f"{path}/pickup_date=2030-01-01"
    spark.createDataFrame(_trip_rows(3), TRIP_SCHEMA).write.parquet(extra)
    result = catalog.sync_partitions(spark, name, path, ["pickup_date"], exclude=[excluded])
    assert result["added"] == 1
    assert trip_tables.scan_trips_by_date(spark, name, "2030-01-01", "2030-01-01").count() == 3
    wider = StructType(trip_tables.TRIP_SCHEMA.fields + [StructField("airport_fee", DoubleType())])
    catalog.register_external_table(spark, name, path, wider, ["pickup_date"], exclude=[excluded])
    assert "airport_fee" in spark.table(name).columns


def test_catalog_discovery_adds_new_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(f"{path}/p1")
    name = f"disc_{uuid.uuid4().hex[:8]}.t"
    assert catalog.discover_table(spark, name, path).columns == ["id", "name"]
    spark.createDataFrame([(2, "b", 3.5)], "id int, name string, score double").write.parquet(f"{path}/p2")
    df = catalog.discover_table(spark, name, path)
    assert df.columns == ["id", "name", "score"] and df.count() == 2


def test_discovery_leaves_out_excluded_files_without_partitions(spark, tmp_path):
    path = str(tmp_path / "my t")
    for folder, rows in (("p1", 3), ("old data/p2", 2), ("p3.tmp", 1)):
        spark.range(rows).write.parquet(f"{path}/{folder}")
    (tmp_path / "my t" / "notes.txt").write_text("no table")  # would fail the scan if it were opened
    name = f"disc_{uuid.uuid4().hex[:8]}.t"
    exclude = ["old data", "*.tmp/*", "*.txt"]
    assert catalog.discover_table(spark, name, path, exclude=exclude).count() == 3
    spark.createDataFrame([(9, "new")], "id long, name string").write.parquet(f"{path}/p4")
    again = catalog.discover_table(spark, name, path, exclude=exclude)
    assert again.columns == ["id", "name"] and again.count() == 4


def test_click_stream_restart_has_no_loss_or_duplicates(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "click_messages.parquet"))
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/part-0.parquet")
    stream = read_event_stream(spark, "parquet", {}, src, spark.read.parquet(os.path.join(sf001, "click_messages.parquet")).schema)
    clicks.clickstream_to_parquet(stream, out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    pq.write_table(table.slice(half), f"{src}/part-1.parquet")
    clicks.clickstream_to_parquet(stream, out, ck).awaitTermination()
    clicks.clickstream_to_parquet(stream, out, ck).awaitTermination()
    want = event_ops.priced_events(spark.read.parquet(os.path.join(sf001, "click_messages.parquet")))
    got = spark.read.parquet(out)
    assert 0 < first < got.count()
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_hourly_counts_state_survives_restart(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "click_messages.parquet"))
    schema = spark.read.parquet(os.path.join(sf001, "click_messages.parquet")).schema
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/part-0.parquet")
    clicks.hourly_action_counts(read_event_stream(spark, "parquet", {}, src, schema), out, ck).awaitTermination()
    pq.write_table(table.slice(half), f"{src}/part-1.parquet")
    clicks.hourly_action_counts(read_event_stream(spark, "parquet", {}, src, schema), out, ck).awaitTermination()
    want = event_ops.hourly_action_counts(event_ops.parse_click_events(
        spark.read.parquet(os.path.join(sf001, "click_messages.parquet"))))
    assert_same_rows(rows_of_spark(spark.read.parquet(out)), rows_of_spark(want))


def test_stream_metrics_drop_rows_later_than_the_watermark(spark, tmp_path):
    from lakemill.operators.metrics import windowed_service_metrics
    from lakemill.plans import metrics

    schema = ("function_name string, request_id string, start_time timestamp, duration_ms double, "
              "memory_used_mb int, is_error boolean, log_message string")
    t0 = dt.datetime(2025, 1, 1, 12, 0)

    def rows(minutes, error=False):
        return [("f", f"r{m}-{i}", t0 + dt.timedelta(minutes=m), 10.0, 128, error, None)
                for i, m in enumerate(minutes)]

    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = rows([1, 2, 6, 31])
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    stream = read_event_stream(spark, "parquet", {}, src, spark.createDataFrame([], schema).schema)
    metrics.stream_service_metrics_job(spark, stream, out, ck).awaitTermination()
    late = rows([3], error=True) + rows([48])  # 12:03 is 28 minutes behind the newest event
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(src)
    metrics.stream_service_metrics_job(spark, stream, out, ck).awaitTermination()
    got = {r.window_start: (r.invocations, r.errors) for r in spark.read.parquet(out).collect()}
    assert got[t0] == (2, 0)  # the late error row is not counted
    batch = {r.window_start: (r.invocations, r.errors) for r in
             windowed_service_metrics(spark.createDataFrame(first + late, schema)).collect()}
    assert batch[t0] == (3, 1)
    assert dt.datetime(2025, 1, 1, 12, 45) not in got  # still open: within ten minutes of the newest event


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from lakemill.__main__ import main

    out = str(tmp_path / "books")
    assert main(["book-report", "--lines", os.path.join(sf001, "book_lines.parquet"), "--out", out]) == 0
    assert spark.read.parquet(f"{out}/chapter_stats").count() > 0


def test_delivery_keeps_failed_records_under_the_error_prefix(spark, sf001, tmp_path):
    import json

    from lakemill.streaming import delivery
    from lakemill.streaming.sources import table_stream

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = table_stream(spark, sf001, "delivery_records")
    delivery.deliver_enriched_records(stream, out, ck, trigger={"availableNow": True}).awaitTermination()
    failed = [json.loads(r.value) for r in spark.read.text(f"{out}/result=ProcessingFailed").collect()]
    want = event_ops.route_failed_records(event_ops.enrich_records(
        spark.read.parquet(os.path.join(sf001, "delivery_records.parquet")))).collect()
    assert sorted((f["recordId"], f["data"]) for f in failed) == sorted((r.recordId, r.data) for r in want)
    delivered = spark.read.text(f"{out}/result=Ok").count()
    assert delivered + len(failed) == spark.read.parquet(os.path.join(sf001, "delivery_records.parquet")).count()
    files = [f for f in os.listdir(f"{out}/result=Ok") if f.startswith("part-")]
    assert files and all(f.endswith(".txt") for f in files)  # uncompressed text


def test_stream_metrics_equal_batch_metrics_on_emitted_windows(spark, sf001):
    from lakemill.plans import metrics

    streamed = rows_of_spark(metrics.stream_service_metrics(spark, sf001).select(
        "function_name", "window_start", "window_end", "avg_duration_ms", "invocations", "errors", "error_rate", "breach"))
    batch = metrics.service_metrics_5min(spark, sf001).join(
        metrics.error_rate_alarm(spark, sf001).select("function_name", "window_start", "error_rate", "breach"),
        ["function_name", "window_start"])
    batch_rows = {r[:2]: r for r in rows_of_spark(batch.select(
        "function_name", "window_start", "window_end", "avg_duration_ms", "invocations", "errors", "error_rate", "breach"))}
    assert streamed and len(streamed) >= 0.95 * len(batch_rows)
    assert_same_rows(streamed, [batch_rows[r[:2]] for r in streamed])


def test_text_report_equals_the_chapter_queries(spark, sf001, tmp_path):
    from lakemill.plans import text as text_plans

    lines = spark.read.parquet(os.path.join(sf001, "book_lines.parquet"))
    stats = text_plans.book_text_report_job(spark, lines, str(tmp_path / "books"))
    keys = ["book_id", "chapter_id"]
    want = (text_plans.chapter_word_stats(spark, sf001)
            .join(text_plans.chapter_stopword_ratio(spark, sf001), keys)
            .join(text_plans.chapter_sentence_stats(spark, sf001), keys)
            .join(text_plans.chapter_sentiment(spark, sf001), keys, "left")
            .withColumn("chapter_emotion_scores", F.coalesce("chapter_emotion_scores", F.lit(0).cast("bigint"))))
    assert_same_rows(rows_of_spark(stats), rows_of_spark(want.select(*stats.columns)))
    top = spark.read.parquet(str(tmp_path / "books" / "top_words"))
    assert_same_rows(rows_of_spark(top), rows_of_spark(text_plans.top_words(spark, sf001)))


def test_observed_count_job_writes_every_row_once(spark, sf001, tmp_path):
    from lakemill.plans import survey

    rows = spark.read.parquet(os.path.join(sf001, "survey_responses.parquet"))
    count = survey.observed_count_write(spark, rows, str(tmp_path / "copy")).first().high_earners
    assert count == survey.count_high_earners(spark, sf001).first().high_earners
    assert_same_rows(rows_of_spark(spark.read.parquet(str(tmp_path / "copy"))), rows_of_spark(rows))


def test_trip_reports_cover_files_of_all_runs(spark, sf001, tmp_path):
    """A second file for the same date, after a run that stopped before its reports were complete."""
    src, out, zones = str(tmp_path / "in"), str(tmp_path / "out"), os.path.join(sf001, "taxi_zones.parquet")
    tables = tmp_path / "tables"
    spark.createDataFrame(_trip_rows(5, day=4) + _trip_rows(2, day=5), TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/f=1")
    trips.trip_reports_job(spark, src, zones, out)
    spark.createDataFrame(_trip_rows(3, day=4), TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/f=2")
    whole_job, trips.write_trip_reports = trips.write_trip_reports, lambda *a, **k: 1 / 0
    try:
        trips.trip_reports_job(spark, src, zones, out)
    except ZeroDivisionError:
        pass
    finally:
        trips.write_trip_reports = whole_job
    spark.read.schema(TRIP_SCHEMA).parquet(src).write.parquet(str(tables / "trips.parquet"))
    spark.read.parquet(zones).write.parquet(str(tables / "taxi_zones.parquet"))
    for _ in range(2):
        trips.trip_reports_job(spark, src, zones, out)
        for name in trips.REPORT_SCHEMAS:
            want = getattr(trips, name)(spark, str(tables))
            assert_same_rows(rows_of_spark(trips.read_trip_report(spark, out, name).select(*want.columns)), rows_of_spark(want))


def _fare_rows(spark, day, fares):
    rows = [(1, dt.datetime(2025, 1, day, 8), dt.datetime(2025, 1, day, 9), 1, 2.0, 1, 2, f, f, 0.0) for f in fares]
    return spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1)


def test_old_fare_reports_are_rewritten_only_when_the_quartiles_move(spark, sf001, tmp_path):
    src, out, zones = str(tmp_path / "in"), str(tmp_path / "out"), os.path.join(sf001, "taxi_zones.parquet")

    def files(day):
        return {p.name: p.stat().st_mtime_ns for p in (tmp_path / "out" / "fare_anomalies" / f"pickup_date=2025-01-{day:02}").glob("part*")}

    def flags():
        rows = trips.read_trip_report(spark, out, "fare_anomalies").collect()
        return sorted({r.total_amount for r in rows if r.amount_anomalies}), len(rows)

    _fare_rows(spark, 1, [float(f) for f in range(1000)] + [5000.0]).write.parquet(f"{src}/f=1")
    trips.trip_reports_job(spark, src, zones, out)
    assert flags() == ([5000.0], 1001)
    first = files(1)
    _fare_rows(spark, 2, [float(f) for f in range(0, 1000, 20)] + [6000.0]).write.parquet(f"{src}/f=2")
    trips.trip_reports_job(spark, src, zones, out)
    assert files(1) == first and flags() == ([5000.0, 6000.0], 1052)

    _fare_rows(spark, 3, [10.0] * 2000).write.parquet(f"{src}/f=3")
    whole_job, trips.write_trip_reports = trips.write_trip_reports, lambda *a, **k: 1 / 0
    try:
        with pytest.raises(ZeroDivisionError):
            trips.trip_reports_job(spark, src, zones, out)
    finally:
        trips.write_trip_reports = whole_job
    trips.trip_reports_job(spark, src, zones, out)
    assert files(1) != first
    found, n = flags()
    values = [*range(1000), 5000, *range(0, 1000, 20), 6000, *[10] * 2000]
    low, high = (sorted(values)[math.ceil(p * len(values)) - 1] for p in (0.25, 0.75))
    assert n == len(values) and found == sorted({float(v) for v in values if not low - 1.5 * (high - low) <= v <= high + 1.5 * (high - low)})


def test_passenger_reports_equal_their_queries_after_an_overwrite(spark, odd, tmp_path):
    raw = spark.read.parquet(os.path.join(odd, "passengers.parquet"))
    for _ in range(2):
        passengers.passenger_reports_job(spark, raw, str(tmp_path / "out"), mode="overwrite")
    want = passengers.survival_by_sex(spark, odd)
    got = spark.read.schema(want.schema).options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(str(tmp_path / "out" / "survival_by_sex"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_single_trip_reports(spark, sf001, tmp_path):
    cleaned, zones = trips.clean_trips(spark, sf001), spark.read.parquet(os.path.join(sf001, "taxi_zones.parquet"))
    for name in ("weekend_trips", "congestion_peak_hours"):
        assert trips.write_trip_report(cleaned, zones, name, str(tmp_path), mode="overwrite") == str(tmp_path / name)
        want = getattr(trips, name)(spark, sf001)
        assert_same_rows(rows_of_spark(trips.read_trip_report(spark, str(tmp_path), name).select(*want.columns)), rows_of_spark(want))
    assert len(list(tmp_path.iterdir())) == 2


def test_a_topic_is_flushed_by_time_or_size():
    from lakemill.streaming.delivery import buffered_topic

    limits, trigger = buffered_topic(record_bytes=1000)
    assert limits == {"minOffsetsPerTrigger": "50000", "maxTriggerDelay": "60s"} and trigger == {"processingTime": "1 second"}


def test_local_sessions_work_without_a_shared_folder(tmp_path):
    """In a process of its own, as the setting belongs to the whole session."""
    code = """
from lakemill.session import build_session, fresh_dir
import lakemill.session as session
spark = build_session("local[1]")
assert not spark.conf.get("spark.checkpoint.dir", None)
path = fresh_dir(spark, "trial")
spark.range(3).write.parquet(path)
assert spark.read.parquet(path).count() == 3 and session.shared_dir(spark) == session.shared_dir(spark)
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120, cwd=os.path.dirname(os.path.dirname(__file__)),
                   env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
