"""Trip queries and the trip report job.

Each report query returns its rows lazily; ``trip_reports_job`` writes the seven reports
(weekend trips, distance buckets, hourly totals, endpoint distances, duration and speed,
congestion peak hours, fare anomalies) as header CSV partitioned by pickup_date.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakemill.operators import trips as ops
from lakemill.operators.sketches import merged_quantiles, quantile_sketch, quantiles_hold
from lakemill.session import fresh_dir, list_dir, path_exists, pin_utc, remove_own_dir, run_concurrently, table_path
from lakemill.sources.files import read_csv_partitioned, write_csv_partitioned


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return ops.clean_trips(spark.read.schema(ops.TRIP_SCHEMA).parquet(table_path(tables_dir, "trips")))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a known, non-negative distance, plus pickup_ts, dropoff_ts and pickup_date."""
    return _cleaned(spark, tables_dir)


def weekend_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saturday and Sunday pickups (a report of the trip report job)."""
    return ops.weekend_trips(_cleaned(spark, tables_dir))


def trip_distance_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per distance bucket ordinal and pickup date (a report of the trip report job)."""
    return ops.daily_bucket_counts(_cleaned(spark, tables_dir))


def hourly_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare total and trip count per pickup hour and date (a report of the trip report job)."""
    return ops.hourly_totals(_cleaned(spark, tables_dir))


def trip_endpoint_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle km between pickup and drop-off zone centroids (a report of the trip report job)."""
    zones = spark.read.parquet(table_path(tables_dir, "taxi_zones"))
    return ops.endpoint_distance(_cleaned(spark, tables_dir), zones)


def trip_duration_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip minutes and miles per minute (a report of the trip report job)."""
    return ops.duration_and_speed(_cleaned(spark, tables_dir))


def congestion_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion-fee trips per hour of day and date, most first (a report of the trip report job)."""
    return ops.peak_hours(_cleaned(spark, tables_dir))


def peak_trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most trips under way at the same moment of each hour."""
    return ops.peak_trips_in_progress(_cleaned(spark, tables_dir))


def daily_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per pickup date, its seven-day total and the revenue of a week before."""
    return ops.daily_revenue_trend(_cleaned(spark, tables_dir))


def fare_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate first and third quartiles of the trip total (rank error 1 %)."""
    return ops.fare_quartiles(_cleaned(spark, tables_dir))


def fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals outside the 1.5 IQR fences of the approximate quartiles (a report of the trip report job)."""
    flagged = ops.flag_iqr_outliers(_cleaned(spark, tables_dir))
    return flagged.select("pickup_date", "total_amount", "amount_anomalies")


def zone_fare_medians_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median total and trip count per pickup zone and date."""
    return ops.zone_fare_medians(_cleaned(spark, tables_dir))


def two_leg_zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-trip chains between zone pairs: the square of the zone-to-zone trip count matrix."""
    return ops.two_leg_flows(_cleaned(spark, tables_dir))


# Report name -> builder over cleaned trips (and zones). Each report carries pickup_date.
def trip_report_frames(cleaned: DataFrame, zones: DataFrame, quartiles: tuple[float, float] | None = None) -> dict[str, DataFrame]:
    return {
        "weekend_trips": ops.weekend_trips(cleaned),
        "trip_distance_buckets": ops.daily_bucket_counts(cleaned),
        "hourly_trip_totals": ops.hourly_totals(cleaned),
        "trip_endpoint_distance": ops.endpoint_distance(cleaned, zones),
        "trip_duration_speed": ops.duration_and_speed(cleaned),
        "congestion_peak_hours": ops.peak_hours(cleaned),
        "fare_anomalies": ops.flag_iqr_outliers(cleaned, quartiles=quartiles).select("pickup_date", "total_amount", "amount_anomalies"),
    }


FARE_QUARTILES = (0.25, 0.75)

# Reports with one row per cleaned trip; the others are aggregates.
ROW_REPORTS = ("weekend_trips", "trip_endpoint_distance", "trip_duration_speed", "fare_anomalies")


def _report_order(name: str) -> tuple:
    """Order of the rows in a report's files: the busiest hours of a date come first."""
    return ("pickup_date", F.desc("count"), "pickup_hour") if name == "congestion_peak_hours" else ()


def write_trip_reports(cleaned: DataFrame, zones: DataFrame, out: str, mode: str = "append",
                       all_trips: DataFrame | None = None, quartiles: tuple[float, float] | None = None) -> dict[str, str]:
    """Write the seven reports as header CSV, one folder each, one sub-folder per pickup_date.

    The cleaned trips are clustered by pickup date once and staged as Parquet under
    ``out/_staging`` (durable if executors are lost, and each report reads only its columns); the
    staging folder is removed when the reports are written. Row-level reports are narrow over that
    clustering (the zone table is broadcast, the quartiles are a scalar subquery) and write without
    another shuffle; only the small aggregated reports are re-clustered.

    The fare fences span all dates. When ``cleaned`` holds some dates only, ``quartiles`` gives
    those of all trips; if they have changed, ``all_trips`` gives the trips to flag anew.
    """
    spark = cleaned.sparkSession
    stage = f"{out.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    cleaned.hint("rebalance", "pickup_date").write.parquet(stage)
    paths = {name: f"{out.rstrip('/')}/{name}" for name in REPORT_SCHEMAS}
    clustered = set(ROW_REPORTS)
    try:
        frames = trip_report_frames(spark.read.schema(cleaned.schema).parquet(stage), zones, quartiles)
        if all_trips is not None:
            frames["fare_anomalies"] = trip_report_frames(all_trips, zones, quartiles)["fare_anomalies"]
            clustered.remove("fare_anomalies")
        # The seven writes are independent jobs; submitting them together lets Spark's scheduler
        # overlap them instead of waiting for each job's slowest task in turn.
        run_concurrently(partial(write_csv_partitioned, frame, paths[name], ["pickup_date"], mode,
                                 sort_within=_report_order(name), cluster=name not in clustered)
                         for name, frame in frames.items())
    finally:
        remove_own_dir(spark, stage)
    return paths


def write_trip_report(cleaned: DataFrame, zones: DataFrame, name: str, out: str, mode: str = "append") -> str:
    """Write one of the seven reports on its own, as header CSV with a sub-folder per pickup_date;
    returns its folder ``out/name``. "overwrite" replaces the pickup dates it writes."""
    path = f"{out.rstrip('/')}/{name}"
    write_csv_partitioned(trip_report_frames(cleaned, zones)[name], path, ["pickup_date"], mode, sort_within=_report_order(name))
    return path


def _last_reported(spark: SparkSession, marks: str) -> int:
    """The newest batch of trips that all reports include, -1 before the first."""
    return max((int(n[6:]) for n in list_dir(spark, marks) if n.startswith("batch=") and path_exists(spark, f"{marks}/{n}/_SUCCESS")), default=-1)


def _fare_quartiles(trips: DataFrame, out: str, checkpoint: str, batches: list[int], reported: int) -> tuple[tuple[float, float] | None, bool]:
    """Quartiles of all stored trips for the fare report, and whether they differ from those that
    the report was written with.

    Each batch is summed up once in a sketch under ``out/_fares``. The quartiles in use stay while
    their ranks are right to one percent. New ones are recorded before any report is written, so a
    run that stops halfway leaves a record newer than the last complete report, and the next run
    writes the whole fare report.
    """
    spark = trips.sparkSession
    for batch in batches:
        if not path_exists(spark, f"{out}/_fares/batch={batch}/_SUCCESS"):
            sketch = trips.where(F.col("batch") == batch).agg(quantile_sketch("total_amount").alias("sketch"))
            sketch.write.mode("overwrite").parquet(f"{out}/_fares/batch={batch}")
    sketches, folder = spark.read.schema("sketch binary").parquet(f"{out}/_fares"), f"{checkpoint}/quartiles"
    known = max((int(n[6:]) for n in list_dir(spark, folder) if n.startswith("batch=") and path_exists(spark, f"{folder}/{n}/_SUCCESS")), default=None)
    if known is not None and known <= reported:
        used = spark.read.schema("q array<double>").parquet(f"{folder}/batch={known}").first().q
        if quantiles_hold(sketches, used, FARE_QUARTILES, rel_error=0.01):
            return tuple(used), False
    new = merged_quantiles(sketches, FARE_QUARTILES)
    if new is not None:
        spark.createDataFrame([(new,)], "q array<double>").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={max(batches)}")
    return new and tuple(new), True


def trip_reports_job(spark: SparkSession, trips_dir: str, zones_path: str, out: str,
                     mode: str = "append", incremental: bool = True, checkpoint: str | None = None,
                     trips_glob: str | None = None) -> dict[str, str]:
    """Read trip files, clean them once, write the seven date-partitioned reports.

    With ``incremental`` the input files are tracked by a file-stream checkpoint (by default
    beside ``out``), so a rerun reads only files added since the last run. Their cleaned trips join
    those of earlier runs under ``out/_trips``, and the reports of every date they touch are
    computed anew from all trips of that date and replaced. The fare report, whose fences span all
    dates, is replaced whole only when new trips move the quartiles by more than their error. A run
    stopped at any point is made good by the next one.

    Otherwise every run reads all files, and ``mode`` is the write mode: "append" adds rows to the
    report folders, "overwrite" replaces the pickup dates it writes.
    """
    pin_utc(spark)
    zones = spark.read.parquet(zones_path)
    out = out.rstrip("/")
    paths = {name: f"{out}/{name}" for name in REPORT_SCHEMAS}
    options = {"pathGlobFilter": trips_glob} if trips_glob else {}
    if not incremental:
        raw = spark.read.schema(ops.TRIP_SCHEMA).options(**options).parquet(trips_dir)
        write_trip_reports(ops.clean_trips(raw), zones, out, mode=mode)
        return paths
    checkpoint = (checkpoint or f"{out}/_progress").rstrip("/")
    stream = spark.readStream.schema(ops.TRIP_SCHEMA).options(maxFileAge="36500d", **options).parquet(trips_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after a stop replaces its own folder.
        (ops.clean_trips(batch).hint("rebalance", "pickup_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("pickup_date").parquet(f"{out}/_trips/batch={batch_id}"))

    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

    marks = f"{checkpoint}/reports_written"
    stored = [int(n[6:]) for n in list_dir(spark, f"{out}/_trips") if n.startswith("batch=")]
    reported = _last_reported(spark, marks)
    if max(stored, default=-1) <= reported:
        return paths
    schema = ops.clean_trips(spark.createDataFrame([], ops.TRIP_SCHEMA)).schema
    trips = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(f"{out}/_trips")
    # one short text per calendar day
    dates = [r[0] for r in trips.where(F.col("batch") > reported).select("pickup_date").distinct().collect()]
    touched = trips.where(F.col("pickup_date").isin([d for d in dates if d is not None]) | (F.col("pickup_date").isNull() & F.lit(None in dates)))
    quartiles, moved = _fare_quartiles(trips, out, checkpoint, stored, reported)
    write_trip_reports(touched.drop("batch"), zones, out, mode="overwrite", all_trips=trips.drop("batch") if moved else None, quartiles=quartiles)
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{marks}/batch={max(stored)}")
    return paths


# Declared columns of each written report, for reading the folders back.
REPORT_SCHEMAS = {
    "weekend_trips": "VendorID int, pickup_ts timestamp, trip_distance double, fare_amount double, "
                     "total_amount double, pickup_date string",
    "trip_distance_buckets": "bucket_order int, number_of_trips bigint, pickup_date string",
    "hourly_trip_totals": "trip_hour timestamp, total_fare_hourly double, total_trip_hourly bigint, "
                          "pickup_date string",
    "trip_endpoint_distance": "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
                              "dropoff_latitude double, Haversine_Distance double, pickup_date string",
    "trip_duration_speed": "VendorID int, trip_distance double, trip_duration_minutes double, trip_speed double, "
                           "pickup_date string",
    "congestion_peak_hours": "pickup_hour int, count bigint, pickup_date string",
    "fare_anomalies": "total_amount double, amount_anomalies boolean, pickup_date string",
}


def read_trip_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read one written report back, pickup_date taken from the folder names."""
    return read_csv_partitioned(spark, f"{out.rstrip('/')}/{name}", REPORT_SCHEMAS[name], ["pickup_date"])


def trip_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trip report job on the trips table into a fresh folder; return the cleaned trips."""
    out = fresh_dir(spark, "trip_reports")
    trip_reports_job(spark, f"{tables_dir.rstrip('/')}/trips.parque[t]", table_path(tables_dir, "taxi_zones"), out,
                     mode="overwrite")
    return _cleaned(spark, tables_dir)


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

_CLEAN_TRIPS = """
    SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d') AS pickup_date
    FROM trips WHERE trip_distance IS NOT NULL AND trip_distance >= 0"""

CLEAN_TRIPS_SQL = _CLEAN_TRIPS

DAILY_REVENUE_TREND_SQL = f"""
WITH c AS ({_CLEAN_TRIPS}),
d AS (SELECT pickup_date, CAST(pickup_date AS DATE) AS day, count(*) AS trips, sum(total_amount) AS revenue FROM c GROUP BY 1, 2)
SELECT d.pickup_date, d.trips, d.revenue,
       (SELECT sum(e.revenue) FROM d e WHERE e.day BETWEEN d.day - 6 AND d.day) AS revenue_7_days,
       (SELECT sum(e.revenue) FROM d e WHERE e.day = d.day - 7) AS revenue_week_before FROM d"""

WEEKEND_TRIPS_SQL = f"""
WITH c AS ({_CLEAN_TRIPS})
SELECT VendorID, pickup_date, pickup_ts, trip_distance, fare_amount, total_amount
FROM c WHERE dayofweek(timezone('UTC', pickup_ts)) IN (0, 6)"""

TRIP_DISTANCE_BUCKETS_SQL = f"""
WITH c AS ({_CLEAN_TRIPS})
SELECT CAST(CASE WHEN trip_distance < 1 THEN 0 WHEN trip_distance < 5 THEN 1 WHEN trip_distance < 10 THEN 2
                 WHEN trip_distance < 15 THEN 3 ELSE 4 END AS INTEGER) AS bucket_order,
       pickup_date, CAST(COUNT(*) AS BIGINT) AS number_of_trips
FROM c GROUP BY 1, 2"""

HOURLY_TRIP_TOTALS_SQL = f"""
WITH c AS ({_CLEAN_TRIPS})
SELECT date_trunc('hour', timezone('UTC', pickup_ts)) AS trip_hour, pickup_date,
       SUM(fare_amount) AS total_fare_hourly, CAST(COUNT(*) AS BIGINT) AS total_trip_hourly
FROM c GROUP BY 1, 2"""

TRIP_ENDPOINT_DISTANCE_SQL = f"""
WITH c AS ({_CLEAN_TRIPS}),
j AS (
  SELECT c.pickup_date, pz.longitude AS pickup_longitude, pz.latitude AS pickup_latitude,
         dz.longitude AS dropoff_longitude, dz.latitude AS dropoff_latitude
  FROM c LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
         LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID),
h AS (
  SELECT *, (1 - cos(radians(dropoff_latitude) - radians(pickup_latitude))
             + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
             * (1 - cos(radians(dropoff_longitude) - radians(pickup_longitude)))) / 2 AS h FROM j)
SELECT pickup_date, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 WHEN h < 0 THEN 0.0 ELSE h END)) AS Haversine_Distance
FROM h"""

TRIP_DURATION_SPEED_SQL = f"""
WITH c AS ({_CLEAN_TRIPS}),
m AS (SELECT pickup_date, VendorID, trip_distance,
             (floor(epoch_us(dropoff_ts) / 1000000) - floor(epoch_us(pickup_ts) / 1000000)) / 60.0 AS minutes
      FROM c)
SELECT pickup_date, VendorID, trip_distance, minutes AS trip_duration_minutes,
       trip_distance / NULLIF(minutes, 0) AS trip_speed
FROM m"""

CONGESTION_PEAK_HOURS_SQL = f"""
WITH c AS ({_CLEAN_TRIPS})
SELECT CAST(hour(timezone('UTC', pickup_ts)) AS INTEGER) AS pickup_hour, pickup_date,
       CAST(COUNT(*) AS BIGINT) AS "count"
FROM c WHERE cbd_congestion_fee > 0 GROUP BY 1, 2 ORDER BY "count" DESC, pickup_hour, pickup_date"""

TWO_LEG_ZONE_FLOWS_SQL = f"""
WITH c AS ({_CLEAN_TRIPS}),
a AS (SELECT PULocationID AS i, DOLocationID AS k, COUNT(*) AS v FROM c GROUP BY 1, 2)
SELECT a.i AS from_zone, b.k AS to_zone, CAST(SUM(a.v * b.v) AS BIGINT) AS two_leg_trips
FROM a JOIN a AS b ON a.k = b.i GROUP BY 1, 2"""

TRIP_TABLE_SQL = """
SELECT *, strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d') AS pickup_date FROM trips"""

RAW_TRIPS_SQL = "SELECT * FROM trips"
