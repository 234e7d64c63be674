"""Restartable stream sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def stream_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = (), trigger: dict | None = None,
                    options: dict | None = None) -> StreamingQuery:
    """Append-only file sink. The sink's own log plus the checkpoint make a restart resume where
    it stopped, with no lost or repeated rows. Returns the running query."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(path)


def stream_to_parquet(stream: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append-only, restartable Parquet sink."""
    return stream_to_files(stream, path, checkpoint, "parquet", trigger=trigger)


def stream_totals_to_table(stream: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running aggregate kept in the checkpointed state store; after every micro-batch the full
    current result replaces the Parquet folder at ``path``. Suited to aggregates whose group
    count stays small (hours x categories), not to per-entity state."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace))
    return _trigger(writer, trigger).start()


def publish_events(messages: DataFrame, fmt: str = "kafka", options: dict | None = None,
                   path: str | None = None, checkpoint: str | None = None,
                   trigger: dict | None = None):
    """Send ``key``/``value`` rows to a topic (``fmt="kafka"``, options name the servers and
    ``topic``) or to a folder of JSON lines. Works for batch and streaming frames."""
    opts = dict(options or {})
    if messages.isStreaming:
        if fmt == "kafka":
            writer = messages.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint)
            return _trigger(writer, trigger).start()
        return stream_to_files(messages, path, checkpoint, fmt, trigger=trigger, options=opts)
    if fmt == "kafka":
        messages.write.format("kafka").options(**opts).save()
    else:
        messages.write.mode("append").format(fmt).options(**opts).save(path)
    return None
