"""Function invocation metrics: batch queries and the streaming metrics job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import metrics as ops
from lakemill.session import fresh_dir, pin_utc, table_path
from lakemill.streaming.sources import table_stream


def _invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "function_invocations"))


def service_metrics_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration, invocations and errors per function and five-minute period."""
    return ops.windowed_service_metrics(_invocations(spark, tables_dir))


def error_rate_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate per function and period with a breach flag above one percent."""
    return ops.error_rate_alarm(ops.windowed_service_metrics(_invocations(spark, tables_dir)))


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of breaching periods per function, from the first to the end of the last."""
    return ops.alarm_episodes(error_rate_alarm(spark, tables_dir))


def sum_results_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invocations whose log reports a sum, with that number."""
    return ops.extract_log_values(_invocations(spark, tables_dir)).select(
        "function_name", "request_id", "start_time", "sum_result")


def duration_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 duration per function and day."""
    return ops.duration_percentiles(_invocations(spark, tables_dir))


def stream_service_metrics_job(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                               watermark: str = "10 minutes", trigger: dict | None = None):
    """Five-minute metrics and alarm over an invocation stream, appended to Parquet as each
    period closes (watermark ``watermark``). Returns the running query."""
    metrics = ops.windowed_service_metrics(stream, watermark=watermark)
    alarm = metrics.withColumn(
        "error_rate", F.try_divide(F.col("errors") * F.lit(100.0), F.col("invocations"))) \
        .withColumn("breach", F.coalesce(F.col("error_rate") > F.lit(1.0), F.lit(False)))
    writer = (alarm.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(out)


def stream_service_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming metrics job over the invocation table as a file stream and return the
    periods it closed."""
    pin_utc(spark)
    stream = table_stream(spark, tables_dir, "function_invocations")
    base = fresh_dir(spark, "stream_service_metrics")
    query = stream_service_metrics_job(spark, stream, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

_METRICS = """
    SELECT function_name,
           make_timestamp(CAST(floor(epoch_us(start_time) / 300000000) * 300000000 AS BIGINT)) AS window_start,
           make_timestamp(CAST(floor(epoch_us(start_time) / 300000000) * 300000000 + 300000000 AS BIGINT)) AS window_end,
           AVG(duration_ms) AS avg_duration_ms, CAST(COUNT(*) AS BIGINT) AS invocations,
           CAST(COUNT(*) FILTER (WHERE is_error) AS BIGINT) AS errors
    FROM function_invocations GROUP BY 1, 2, 3"""

SERVICE_METRICS_5MIN_SQL = _METRICS

ERROR_RATE_ALARM_SQL = f"""
WITH m AS ({_METRICS})
SELECT function_name, window_start, invocations, errors, errors * 100.0 / invocations AS error_rate,
       errors * 100 > invocations AS breach FROM m"""

ALARM_EPISODES_SQL = f"""
WITH m AS ({_METRICS}),
b AS (SELECT *, errors * 100.0 / invocations AS error_rate FROM m WHERE errors * 100 > invocations),
r AS (SELECT *, epoch_us(window_start) // 300000000
                - row_number() OVER (PARTITION BY function_name ORDER BY window_start) AS run FROM b)
SELECT function_name, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS periods,
       CAST(sum(invocations) AS BIGINT) AS invocations, CAST(sum(errors) AS BIGINT) AS errors, max(error_rate) AS peak_error_rate
FROM r GROUP BY function_name, run"""

SUM_RESULTS_FROM_LOGS_SQL = r"""
SELECT function_name, request_id, start_time,
       CAST(regexp_extract(log_message, 'The sum result is (-?[0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) AS sum_result
FROM function_invocations WHERE regexp_matches(log_message, 'The sum result is (-?[0-9]+(?:\.[0-9]+)?)')"""
