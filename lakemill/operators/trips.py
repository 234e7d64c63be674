"""Taxi trip cleaning and reports. All work per row or per (date, hour, bucket) group, so each
report is one scan plus at most one partially-aggregated shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StructField, StructType, TimestampType)

from lakemill.functions.bands import DISTANCE_EDGES, band_ordinal
from lakemill.functions.geo import haversine_km
from lakemill.operators.aggregates import quantile_column
from lakemill.operators.joins import bounded_broadcast
from lakemill.operators.timelines import look_back, peak_concurrency

# Declared columns of the raw trip files.
TRIP_SCHEMA = StructType([
    StructField("VendorID", IntegerType()),
    StructField("tpep_pickup_datetime", TimestampType()),
    StructField("tpep_dropoff_datetime", TimestampType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("PULocationID", IntegerType()),
    StructField("DOLocationID", IntegerType()),
    StructField("fare_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("cbd_congestion_fee", DoubleType()),
])

# Zone centroid table size bound: the taxi zone map has a few hundred zones.
ZONE_ROW_LIMIT = 100_000


def clean_trips(trips: DataFrame) -> DataFrame:
    """Keep rows with a known, non-negative distance; add pickup_ts, dropoff_ts and the UTC
    pickup date as ``yyyy-MM-dd`` text (session time zone must be UTC)."""
    return (trips.where(F.col("trip_distance").isNotNull() & (F.col("trip_distance") >= 0))
            .withColumns({
                "pickup_ts": F.col("tpep_pickup_datetime"),
                "dropoff_ts": F.col("tpep_dropoff_datetime"),
                "pickup_date": F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM-dd"),
            }))


def weekend_trips(cleaned: DataFrame) -> DataFrame:
    """Saturday and Sunday pickups with vendor, date, time, distance, fare and total."""
    return (cleaned.where(F.dayofweek("pickup_ts").isin(1, 7))
            .select("VendorID", "pickup_date", "pickup_ts", "trip_distance", "fare_amount", "total_amount"))


def distance_buckets(cleaned: DataFrame, column: str = "trip_distance", edges=DISTANCE_EDGES) -> DataFrame:
    """Add ``bucket_order``: 0 below 1 mile ... 4 at 15 miles and above; an edge goes up."""
    return cleaned.withColumn("bucket_order", band_ordinal(F.col(column), edges))


def daily_bucket_counts(cleaned: DataFrame) -> DataFrame:
    """Trips per distance bucket ordinal and pickup date."""
    return (distance_buckets(cleaned).groupBy("bucket_order", "pickup_date")
            .agg(F.count(F.lit(1)).alias("number_of_trips")))


def hourly_totals(cleaned: DataFrame) -> DataFrame:
    """Fare total and trip count per pickup hour (hours without trips are absent)."""
    return (cleaned.groupBy(F.date_trunc("hour", "pickup_ts").alias("trip_hour"), "pickup_date")
            .agg(F.sum("fare_amount").alias("total_fare_hourly"),
                 F.count(F.lit(1)).alias("total_trip_hourly")))


def peak_hours(cleaned: DataFrame) -> DataFrame:
    """Trips charged a congestion fee per hour of day and pickup date, most first."""
    return (cleaned.where(F.col("cbd_congestion_fee") > 0)
            .groupBy(F.hour("pickup_ts").alias("pickup_hour"), "pickup_date")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "pickup_hour", "pickup_date"))


def peak_trips_in_progress(cleaned: DataFrame) -> DataFrame:
    """Most trips under way at the same moment of each hour, and when that was."""
    return peak_concurrency(cleaned, "pickup_ts", "dropoff_ts", name="peak_trips")


def daily_revenue_trend(cleaned: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, beside the revenue of the seven days that end with it and
    of the day a week before."""
    daily = cleaned.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    return look_back(daily, [], F.unix_date(F.to_date("pickup_date")),
                     {"revenue_7_days": ("revenue", 0, 6), "revenue_week_before": ("revenue", 7, 7)})


def attach_endpoints(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join the zone centroids twice, as pickup and drop-off. The zone table is broadcast
    after a size check, so the trip side is never shuffled; unknown zones give null coordinates
    and a zone listed twice yields one row per matching combination."""
    z = zones.select("LocationID", "longitude", "latitude")
    z = bounded_broadcast(z, ZONE_ROW_LIMIT)
    pu = z.select(F.col("LocationID").alias("PULocationID"),
                  F.col("longitude").alias("pickup_longitude"), F.col("latitude").alias("pickup_latitude"))
    do = z.select(F.col("LocationID").alias("DOLocationID"),
                  F.col("longitude").alias("dropoff_longitude"), F.col("latitude").alias("dropoff_latitude"))
    return cleaned.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")


def endpoint_distance(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Great-circle km between the pickup and drop-off zone centroids."""
    joined = attach_endpoints(cleaned, zones)
    return joined.select(
        "pickup_date", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        haversine_km(F.col("pickup_latitude"), F.col("pickup_longitude"),
                     F.col("dropoff_latitude"), F.col("dropoff_longitude")).alias("Haversine_Distance"))


def duration_and_speed(cleaned: DataFrame) -> DataFrame:
    """Trip minutes from whole epoch seconds and speed in miles per minute; a zero duration gives
    a null speed and negative durations are kept."""
    minutes = (F.unix_timestamp("dropoff_ts") - F.unix_timestamp("pickup_ts")) / F.lit(60.0)
    return cleaned.select(
        "pickup_date", "VendorID", "trip_distance", minutes.alias("trip_duration_minutes"),
        F.try_divide(F.col("trip_distance"), minutes).alias("trip_speed"))


def fare_quartiles(cleaned: DataFrame, column: str = "total_amount", rel_error: float = 0.01) -> DataFrame:
    """One row: approximate first and third quartiles (nulls ignored)."""
    q = cleaned.agg(quantile_column(column, [0.25, 0.75], rel_error).alias("__q"))
    return q.select(F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))


def flag_iqr_outliers(cleaned: DataFrame, column: str = "total_amount", k: float = 1.5,
                      rel_error: float = 0.01, name: str = "amount_anomalies",
                      quartiles: tuple[float, float] | None = None) -> DataFrame:
    """Flag values strictly outside [Q1 - k*IQR, Q3 + k*IQR] of the global quartiles.

    The quartiles are a scalar subquery: one partially aggregated sketch, computed once and
    shared by every row, with no join. Null values give a null flag. ``quartiles`` gives them
    instead, for rows that are a part of all.
    """
    v = F.col(column)
    if quartiles is not None:
        low, high = quartiles
        return cleaned.withColumn(name, (v < low - k * (high - low)) | (v > high + k * (high - low)))
    q = F.col("__q")
    iqr = q[1] - q[0]
    fences = (cleaned.agg(quantile_column(column, [0.25, 0.75], rel_error).alias("__q"))
              .select(F.struct((q[0] - F.lit(k) * iqr).alias("lo"), (q[1] + F.lit(k) * iqr).alias("hi")))
              .scalar())
    return cleaned.withColumn(name, (v < fences["lo"]) | (v > fences["hi"]))


def zone_fare_medians(cleaned: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Approximate median total and trip count per pickup zone and date (groups with at least one
    total). Sketches merge partially on every task, so a hot zone costs no more than others."""
    agg = cleaned.groupBy("PULocationID", "pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("total_amount").alias("__n"),
        quantile_column("total_amount", 0.5, rel_error).alias("median_total"))
    return agg.where(F.col("__n") > 0).drop("__n")


def zone_flow_matrix(cleaned: DataFrame) -> DataFrame:
    """Sparse zone-to-zone trip counts (i = pickup zone, k = drop-off zone)."""
    return (cleaned.groupBy(F.col("PULocationID").alias("i"), F.col("DOLocationID").alias("k"))
            .agg(F.count(F.lit(1)).alias("v")))


def two_leg_flows(cleaned: DataFrame) -> DataFrame:
    """A x A for the trip count matrix A: chains of two trips through any middle zone.

    The matrix is aggregated first (at most zones^2 cells, whatever the trip count), so the
    self-join works on cells, never on trips.
    """
    from lakemill.operators.joins import matrix_multiply

    a = zone_flow_matrix(cleaned)
    b = a.select(F.col("i").alias("k"), F.col("k").alias("j"), "v")
    c = matrix_multiply(a, b, i="i", k="k", j="j", v="v", out="two_leg_trips")
    return c.where(F.col("two_leg_trips") > 0).select(
        F.col("i").alias("from_zone"), F.col("j").alias("to_zone"), F.col("two_leg_trips").cast("bigint"))
