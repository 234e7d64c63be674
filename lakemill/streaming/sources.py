"""Stream sources. Every source yields the message columns of a topic (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``), whether read from a Kafka topic or from
files holding the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_event_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      path: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Subscribe from the earliest offset.

    ``fmt="kafka"`` needs ``kafka.bootstrap.servers`` and ``subscribe`` in ``options`` (and the
    Kafka connector on the classpath). Any file format reads ``path`` with a declared ``schema``;
    each file is read once and the checkpoint of the consuming query records which.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    if schema is None or path is None:
        raise ValueError("file streams need a path and a declared schema")
    opts.setdefault("maxFileAge", "36500d")  # older files count too, however late they arrive
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, options: dict | None = None) -> DataFrame:
    """One ``<name>.parquet`` table of a folder, a file or a folder of files, read as a file stream."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    # a pattern, as a stream takes a single file only by one
    return read_event_stream(spark, "parquet", options, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema)
