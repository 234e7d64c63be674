"""Run a lakemill job from the command line, e.g. under spark-submit:

    spark-submit --py-files lakemill.zip -m lakemill trip-reports \\
        --trips /data/trips --zones /data/taxi_zones.parquet --out /data/reports

``python -m lakemill --help`` lists the jobs. The master and resources come from spark-submit or
the Spark configuration, never from the job.
"""

from __future__ import annotations

import argparse
import sys

from lakemill.session import build_session


def _trip_reports(spark, a):
    from lakemill.plans import trips
    trips.trip_reports_job(spark, a.trips, a.zones, a.out, mode=a.mode, incremental=not a.full)


def _ingest(spark, a):
    from lakemill.operators.trips import TRIP_SCHEMA
    from lakemill.sources.incremental import ingest_new_files
    ingest_new_files(spark, a.source, TRIP_SCHEMA, a.target)


def _register_trips(spark, a):
    from lakemill.plans import trip_tables
    trip_tables.register_trip_table(spark, a.name, a.path, exclude=a.exclude or ())


def _compact_trips(spark, a):
    from lakemill.plans import trip_tables
    trip_tables.compact_trip_table(spark, a.path)


def _passenger_reports(spark, a):
    from lakemill.plans import passengers
    raw = spark.read.format(a.format).options(header="true", inferSchema="true").load(a.input)
    passengers.passenger_reports_job(spark, raw, a.out, mode=a.mode)


def _quality_load(spark, a):
    from lakemill.plans import passengers
    passengers.quality_gated_load_job(spark, a.input, a.out, database=a.database, rule_report=a.rule_report)


def _indicator_series(spark, a):
    from lakemill.plans import indicators
    wide = spark.read.format(a.format).options(header="true").load(a.input)
    indicators.indicator_series_job(spark, wide, a.out, codes=a.codes or indicators.DEFAULT_CODES, mode=a.mode)


def _flight_delays(spark, a):
    from lakemill.plans import delays
    delays.flight_delay_analysis_job(spark, a.csv, a.out)


def _book_report(spark, a):
    from lakemill.plans import text
    text.book_text_report_job(spark, spark.read.parquet(a.lines), a.out)


def _apply_user_requests(spark, a):
    from lakemill.plans import users
    snapshot = users.latest_snapshot(spark, a.out) if a.snapshot is None else spark.read.parquet(a.snapshot)
    users.apply_user_requests_job(spark, snapshot, spark.read.parquet(a.requests), a.out)


def _stream_source(spark, a, file_options=None, topic_options=None):
    from lakemill.streaming.sources import read_event_stream
    if a.kafka_servers:
        return read_event_stream(spark, "kafka", {"kafka.bootstrap.servers": a.kafka_servers, "subscribe": a.topic, **(topic_options or {})})
    schema = spark.read.parquet(a.schema_from).schema
    return read_event_stream(spark, "parquet", file_options or {}, a.source, schema)


def _clickstream(spark, a):
    from lakemill.streaming import clicks
    trigger = {"processingTime": "1 minute"} if a.continuous else {"availableNow": True}
    clicks.clickstream_to_parquet(_stream_source(spark, a), a.out, a.checkpoint,
                                  trigger).awaitTermination()


def _deliver_records(spark, a):
    from lakemill.streaming import delivery
    limits, when_full = delivery.buffered_topic()
    trigger = (when_full if a.kafka_servers else None) if a.continuous else {"availableNow": True}
    source = _stream_source(spark, a, topic_options=limits if a.continuous else None)
    delivery.deliver_enriched_records(source, a.out, a.checkpoint, trigger).awaitTermination()


def _service_metrics(spark, a):
    from lakemill.plans import metrics
    trigger = {"processingTime": "1 minute"} if a.continuous else None
    metrics.stream_service_metrics_job(spark, _stream_source(spark, a), a.out,
                                       a.checkpoint, trigger=trigger).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakemill", description="Run a lakemill job.")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("trip-reports", help="seven date-partitioned trip reports (only new files)")
    s.add_argument("--trips", required=True)
    s.add_argument("--zones", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--mode", default="append", choices=["append", "overwrite"])
    s.add_argument("--full", action="store_true", help="read every file, not only new ones")
    s.set_defaults(run=_trip_reports)

    s = sub.add_parser("compact-trips", help="merge the small files of a date-partitioned trip table")
    s.add_argument("--path", required=True)
    s.set_defaults(run=_compact_trips)

    s = sub.add_parser("ingest-trips", help="append trip files no earlier run has taken")
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.set_defaults(run=_ingest)

    s = sub.add_parser("register-trips", help="catalog date-partitioned trip files")
    s.add_argument("--name", required=True, help="database.table")
    s.add_argument("--path", required=True)
    s.add_argument("--exclude", nargs="*")
    s.set_defaults(run=_register_trips)

    s = sub.add_parser("passenger-reports", help="clean manifest, age bands and survival tables")
    s.add_argument("--input", required=True)
    s.add_argument("--format", default="csv")
    s.add_argument("--out", required=True)
    s.add_argument("--mode", default="append", choices=["append", "overwrite"])
    s.set_defaults(run=_passenger_reports)

    s = sub.add_parser("quality-load", help="rule-gated passenger load")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--database", default="passenger_quality")
    s.add_argument("--rule-report")
    s.set_defaults(run=_quality_load)

    s = sub.add_parser("indicator-series", help="wide indicators to long series by name and year")
    s.add_argument("--input", required=True)
    s.add_argument("--format", default="csv")
    s.add_argument("--out", required=True)
    s.add_argument("--codes", nargs="*")
    s.add_argument("--mode", default="append", choices=["append", "overwrite"])
    s.set_defaults(run=_indicator_series)

    s = sub.add_parser("flight-delays", help="delay profile, top carriers and airports, cause ranking")
    s.add_argument("--csv", required=True)
    s.add_argument("--out", required=True)
    s.set_defaults(run=_flight_delays)

    s = sub.add_parser("book-report", help="word, sentence, co-occurrence and chapter statistics")
    s.add_argument("--lines", required=True, help="Parquet of (book_id, line_no, text)")
    s.add_argument("--out", required=True)
    s.set_defaults(run=_book_report)

    s = sub.add_parser("apply-user-requests", help="new user snapshot from change requests")
    s.add_argument("--snapshot", help="defaults to the latest snapshot under --out")
    s.add_argument("--requests", required=True)
    s.add_argument("--out", required=True)
    s.set_defaults(run=_apply_user_requests)

    for name, fn, help_text in (("clickstream", _clickstream, "priced click events to Parquet"),
                                ("deliver-records", _deliver_records, "enriched records as JSON lines"),
                                ("service-metrics", _service_metrics, "five-minute metrics and alarm")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--source", help="folder of message files (or use --kafka-servers)")
        s.add_argument("--schema-from", help="a file with the message columns, for file sources")
        s.add_argument("--kafka-servers")
        s.add_argument("--topic")
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--continuous", action="store_true", help="keep running instead of draining and stopping")
        s.set_defaults(run=fn)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app=f"lakemill-{args.job}")
    args.run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
