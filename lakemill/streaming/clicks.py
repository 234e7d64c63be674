"""Click stream jobs: priced events to Parquet, raw text consumer, hourly reports, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemill.operators import events as ops
from lakemill.streaming.sinks import stream_to_files, stream_to_parquet, stream_totals_to_table


def clickstream_to_parquet(messages: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Parse click messages, keep priced events and append them to Parquet; returns the query."""
    return stream_to_parquet(ops.priced_events(messages), path, checkpoint, trigger)


def consume_text(messages: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Messages as UTF-8 text (bad bytes become U+FFFD) with partition and offset. Consumed
    offsets live in the checkpoint, so a restart never rereads."""
    text = messages.select("partition", "offset", ops.decode_utf8(F.col("value")).alias("text"))
    return stream_to_files(text, path, checkpoint, "parquet", trigger=trigger)


def hourly_action_counts(messages: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running events and revenue per action and event hour; state survives restarts."""
    return stream_totals_to_table(ops.hourly_action_counts(ops.parse_click_events(messages)), path,
                                  checkpoint, trigger)


def hourly_category_revenue(messages: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running events and revenue per item category and event hour over priced events."""
    return stream_totals_to_table(ops.hourly_category_revenue(ops.priced_events(messages)), path,
                                  checkpoint, trigger)
