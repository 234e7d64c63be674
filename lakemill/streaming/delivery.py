"""Buffered delivery of enriched records as newline-separated JSON text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakemill.operators import events as ops
from lakemill.streaming.sinks import stream_to_files

# The delivery buffer is flushed after this time, or earlier once it holds so many bytes.
FLUSH_INTERVAL = "60 seconds"
FLUSH_BYTES = 50 * 1000 * 1000


def buffered_topic(record_bytes: int = 500) -> tuple[dict[str, str], dict[str, str]]:
    """Options of a Kafka source and the trigger that flush by time or size, whichever is first.

    Kafka counts records, so ``record_bytes`` gives their usual size. The trigger looks every second
    whether either limit is reached.
    """
    limits = {"minOffsetsPerTrigger": str(FLUSH_BYTES // record_bytes), "maxTriggerDelay": FLUSH_INTERVAL.replace(" seconds", "s")}
    return limits, {"processingTime": "1 second"}


def deliver_enriched_records(records: DataFrame, prefix: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Enrich each record and write one uncompressed JSON line per record under ``prefix``:
    ``result=Ok/`` holds the enriched objects, ``result=ProcessingFailed/`` (the error prefix)
    the failed records with all their columns. The default trigger flushes all that has arrived
    every 60 seconds, so a backlog never waits for later intervals. To flush a topic by size as
    well, read it with the options of :func:`buffered_topic` and pass its trigger."""
    others = [c for c in records.columns if c not in ("recordId", "data")]
    lines = ops.delivery_lines(ops.enrich_records(records, keep=others))
    return stream_to_files(lines, prefix, checkpoint, "text", partition_by=["result"],
                           trigger=trigger or {"processingTime": FLUSH_INTERVAL})
