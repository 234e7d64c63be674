"""Flight delay queries and the delay analysis job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemill.operators import delays as ops
from lakemill.session import fresh_dir, run_concurrently, table_path
from lakemill.sources.files import read_csv_inferred


def _delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "delay_causes"))


def delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every delay-table column."""
    return ops.delay_profile(_delays(spark, tables_dir))


def top_carriers_by_mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five carriers with the highest mean arrival delay per row."""
    return ops.top_carriers_by_mean_delay(_delays(spark, tables_dir))


def top_airports_by_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three airports with the most cancelled arrivals."""
    return ops.top_airports_by_cancellations(_delays(spark, tables_dir))


def delay_cause_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total delay minutes per cause, largest first."""
    return ops.delay_cause_ranking(_delays(spark, tables_dir))


def main_delay_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cause with the most delay minutes."""
    return ops.delay_cause_ranking(_delays(spark, tables_dir), k=1)


def carrier_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delayed arrivals per carrier and month, beside that of a year earlier."""
    return ops.carrier_delay_trend(_delays(spark, tables_dir))


def flight_delay_analysis_job(spark: SparkSession, csv_path: str, out: str | None = None) -> dict[str, DataFrame]:
    """Read the delay CSV (header, inferred types), then profile it, find the top carriers and
    airports and rank the delay causes. With ``out``, each result is also written as Parquet in its
    own folder. The text is parsed once, into a typed table that all results read."""
    typed = f"{fresh_dir(spark, 'flight-delays')}/rows"
    read_csv_inferred(spark, csv_path).write.parquet(typed)
    df = spark.read.parquet(typed)
    results = {
        "delay_profile": ops.delay_profile(df),
        "top_carriers_by_mean_delay": ops.top_carriers_by_mean_delay(df),
        "top_airports_by_cancellations": ops.top_airports_by_cancellations(df),
        "delay_cause_ranking": ops.delay_cause_ranking(df),
    }
    if out:
        root = out.rstrip("/")
        run_concurrently(partial(frame.coalesce(1).write.mode("overwrite").parquet, f"{root}/{name}")
                         for name, frame in results.items())
        results = {name: spark.read.parquet(f"{root}/{name}") for name in results}
    return results


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

_NUMERIC_COLUMNS = ["year", "month", "arr_flights", "arr_del15", "carrier_ct", "weather_ct", "nas_ct",
                    "security_ct", "late_aircraft_ct", "arr_cancelled", "arr_diverted", "arr_delay",
                    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
_TEXT_COLUMNS = ["carrier", "carrier_name", "airport", "airport_name"]

DELAY_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c}) AS mean, "
     f"STDDEV_SAMP({c}) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min_num, CAST(MAX({c}) AS DOUBLE) AS max_num, "
     f"CAST(NULL AS VARCHAR) AS min_str, CAST(NULL AS VARCHAR) AS max_str FROM delay_causes"
     for c in _NUMERIC_COLUMNS]
    + [f"SELECT '{c}', CAST(COUNT({c}) AS BIGINT), NULL, NULL, NULL, NULL, MIN({c}), MAX({c}) FROM delay_causes"
       for c in _TEXT_COLUMNS])

TOP_CARRIERS_BY_MEAN_DELAY_SQL = """
SELECT carrier_name, AVG(arr_delay) AS Average_Delays FROM delay_causes GROUP BY 1
ORDER BY Average_Delays DESC NULLS LAST, carrier_name LIMIT 5"""

TOP_AIRPORTS_BY_CANCELLATIONS_SQL = """
SELECT airport, airport_name, SUM(arr_cancelled) AS Cancellation_Count FROM delay_causes GROUP BY 1, 2
ORDER BY Cancellation_Count DESC NULLS LAST, airport, airport_name LIMIT 3"""

DELAY_CAUSE_RANKING_SQL = """
WITH t AS (SELECT SUM(carrier_delay) AS c, SUM(weather_delay) AS w, SUM(nas_delay) AS n,
                  SUM(security_delay) AS s, SUM(late_aircraft_delay) AS l FROM delay_causes)
SELECT reason, total_delay FROM (
  SELECT 'Carrier' AS reason, c AS total_delay FROM t UNION ALL SELECT 'Weather', w FROM t
  UNION ALL SELECT 'NAS', n FROM t UNION ALL SELECT 'Security', s FROM t UNION ALL SELECT 'Late_Aircraft', l FROM t)
ORDER BY total_delay DESC NULLS LAST, reason"""

CARRIER_DELAY_TREND_SQL = """
WITH m AS (SELECT carrier, year, month, sum(arr_flights) AS flights, sum(arr_del15) AS delayed FROM delay_causes
           WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL GROUP BY ALL)
SELECT m.*, m.delayed / nullif(m.flights, 0) AS delayed_share, p.delayed / nullif(p.flights, 0) AS last_year_share
FROM m LEFT JOIN m p ON p.carrier = m.carrier AND p.month = m.month AND p.year = m.year - 1"""

MAIN_DELAY_CAUSE_SQL = DELAY_CAUSE_RANKING_SQL + " LIMIT 1"
