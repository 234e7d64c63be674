"""Trip tables in the catalog: registration over date-partitioned files and pruned scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemill.operators.trips import TRIP_SCHEMA
from lakemill.session import pin_utc
from lakemill.sources.catalog import register_external_table, scan_date_range
from lakemill.sources.compaction import MIB, merge_small_files
from lakemill.sources.files import write_parquet_partitioned

# Declared columns of the cataloged trip table: the raw columns plus the pickup date partition.
TRIP_TABLE_SCHEMA = StructType(TRIP_SCHEMA.fields + [StructField("pickup_date", StringType())])


def write_trips_by_date(trips: DataFrame, path: str, mode: str = "append") -> None:
    """Raw trips as Parquet under one folder per UTC pickup date (yyyy-MM-dd)."""
    pin_utc(trips.sparkSession)
    dated = trips.withColumn("pickup_date", F.date_format("tpep_pickup_datetime", "yyyy-MM-dd"))
    write_parquet_partitioned(dated, path, ["pickup_date"], mode=mode)


def compact_trip_table(spark: SparkSession, path: str, aim: int = 128 * MIB, small: int = 64 * MIB) -> DataFrame:
    """Merge the small files that many writes leave in each pickup date's folder; returns the table."""
    merge_small_files(spark, path, TRIP_SCHEMA, aim, small)
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(path)


def register_trip_table(spark: SparkSession, name: str, path: str, exclude=()) -> DataFrame:
    """Create the database and the external trip table over ``path`` with declared columns and
    register its date partitions (rerun to pick up new ones). Returns the table."""
    return register_external_table(spark, name, path, TRIP_TABLE_SCHEMA, ["pickup_date"], exclude=exclude)


def scan_trips_by_date(spark: SparkSession, name: str, first_date: str | None = None,
                       last_date: str | None = None) -> DataFrame:
    """Rows of the cataloged trip table with pickup_date in [first_date, last_date]; only the
    matching partitions are listed and read."""
    return scan_date_range(spark, name, first_date, last_date, "pickup_date")
