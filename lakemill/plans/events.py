"""Click message and delivery record queries. Streaming ones read the table as a file stream,
run to the end of the available input and return what their sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemill.operators import events as ops
from lakemill.session import fresh_dir, pin_utc, table_path
from lakemill.streaming import clicks, delivery
from lakemill.streaming.sinks import publish_events
from lakemill.streaming.sources import table_stream


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "delivery_records"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "click_messages"))


def enrich_delivery_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records decoded, categorized and re-encoded; undecodable ones marked ProcessingFailed."""
    return ops.enrich_records(_records(spark, tables_dir))


def write_failed_records(spark: SparkSession, records: DataFrame, error_prefix: str) -> DataFrame:
    """Write undecodable records (id and original data, as JSON lines) under ``error_prefix``."""
    failed = ops.route_failed_records(ops.enrich_records(records))
    failed.write.mode("append").json(error_prefix)
    return spark.read.schema("recordId string, data string").json(error_prefix)


def route_failed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable records written under an error prefix and read back."""
    out = fresh_dir(spark, "route_failed_records")
    return write_failed_records(spark, _records(spark, tables_dir), f"{out}/processing-failed")


def deliver_enriched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the buffered delivery stream over the records and parse the delivered lines."""
    base = fresh_dir(spark, "deliver_enriched_records")
    stream = table_stream(spark, tables_dir, "delivery_records")
    query = delivery.deliver_enriched_records(stream, f"{base}/out", f"{base}/checkpoint",
                                              trigger={"availableNow": True})
    query.awaitTermination()
    # read from the top, where the sink's log tells which files belong to finished batches
    lines = spark.read.text(f"{base}/out").where("result = 'Ok'")
    return ops.parse_delivered_line(lines)


def clickstream_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the click stream to Parquet from the earliest message and return what it wrote."""
    base = fresh_dir(spark, "clickstream_to_parquet")
    query = clicks.clickstream_to_parquet(table_stream(spark, tables_dir, "click_messages"),
                                          f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def decode_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the text consumer over the click messages and return partition, offset and text."""
    base = fresh_dir(spark, "decode_click_messages")
    query = clicks.consume_text(table_stream(spark, tables_dir, "click_messages"),
                                f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def publish_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish priced click events as JSON messages keyed by user to a folder sink."""
    base = fresh_dir(spark, "publish_click_events")
    messages = ops.publish_frame(ops.priced_events(_messages(spark, tables_dir)))
    publish_events(messages, fmt="json", path=f"{base}/topic")
    return spark.read.schema("key string, value string").json(f"{base}/topic")


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly action totals stream and return its current result."""
    pin_utc(spark)
    base = fresh_dir(spark, "hourly_action_counts")
    query = clicks.hourly_action_counts(table_stream(spark, tables_dir, "click_messages"),
                                        f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def hourly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly category revenue stream and return its current result."""
    pin_utc(spark)
    base = fresh_dir(spark, "hourly_category_revenue")
    query = clicks.hourly_category_revenue(table_stream(spark, tables_dir, "click_messages"),
                                           f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each user, separated by more than half an hour without events."""
    return ops.user_sessions(_messages(spark, tables_dir))


def daily_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per UTC event day."""
    return ops.daily_distinct_users(ops.parse_click_events(_messages(spark, tables_dir)))
