"""Flight delay analysis: profile, top carriers and airports, ranked delay causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.aggregates import profile_columns, rank_column_totals
from lakemill.operators.relational import top_groups_by_mean, top_groups_by_sum
from lakemill.operators.timelines import look_back

# Delay-minute columns and the cause names they are reported under.
DELAY_CAUSES = {
    "carrier_delay": "Carrier",
    "weather_delay": "Weather",
    "nas_delay": "NAS",
    "security_delay": "Security",
    "late_aircraft_delay": "Late_Aircraft",
}


def delay_profile(df: DataFrame) -> DataFrame:
    """Profile of every column of the delay table."""
    return profile_columns(df)


def top_carriers_by_mean_delay(df: DataFrame, k: int = 5) -> DataFrame:
    """The k carriers with the highest mean arr_delay, ties by name."""
    return top_groups_by_mean(df, ["carrier_name"], "arr_delay", k, "Average_Delays")


def top_airports_by_cancellations(df: DataFrame, k: int = 3) -> DataFrame:
    """The k airports with the most cancellations, ties by code and name."""
    out = top_groups_by_sum(df, ["airport", "airport_name"], "arr_cancelled", k, "Cancellation_Count")
    return out.withColumn("Cancellation_Count", F.col("Cancellation_Count").cast("double"))


def delay_cause_ranking(df: DataFrame, k: int | None = None) -> DataFrame:
    """Delay minutes per cause, largest first; k keeps the first k."""
    return rank_column_totals(df, DELAY_CAUSES, k, label="reason", total="total_delay")


def carrier_delay_trend(df: DataFrame) -> DataFrame:
    """Share of delayed arrivals per carrier and month, weighted by flights, beside the share of the
    same month a year earlier. Rows without a number of flights or of delayed ones are left out."""
    known = df.where(F.col("arr_flights").isNotNull() & F.col("arr_del15").isNotNull())
    monthly = known.groupBy("carrier", "year", "month").agg(F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed"))
    shares = monthly.withColumn("delayed_share", F.try_divide("delayed", "flights"))
    return look_back(shares, ["carrier"], F.col("year") * 12 + F.col("month"), {"last_year_share": ("delayed_share", 12, 12)})
