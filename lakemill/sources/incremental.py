"""Incremental file ingest: each run appends only files no earlier run has taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def progress_path(target: str) -> str:
    """Where the progress record of ``target`` lives: a folder beside it."""
    return f"{target.rstrip('/')}_progress"


def ingest_new_files(spark: SparkSession, source: str, schema: StructType, target: str,
                     fmt: str = "parquet", checkpoint: str | None = None,
                     options: dict | None = None) -> DataFrame:
    """Append every row of every not-yet-processed file under ``source`` to ``target``.

    A file stream with ``availableNow`` reads what is new, writes it through the file sink
    (whose log makes each batch visible exactly once) and stops. The progress record (file log
    and offsets) lives beside the target, so a run stopped midway restarts from the last
    committed batch without losing or doubling rows. Files in sub-folders count too. Returns
    the target's contents.
    """
    opts = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **(options or {})}
    stream = spark.readStream.format(fmt).schema(schema).options(**opts).load(source)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint or progress_path(target))
             .trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target)
