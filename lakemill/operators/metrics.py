"""Service metrics over function invocation logs: windowed metrics, an error-rate alarm, values
extracted from log lines and duration percentiles. Work on batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.aggregates import quantile_column
from lakemill.operators.timelines import merge_runs

# A log line reporting a sum: the phrase, one space, then a signed decimal number.
SUM_RESULT_PATTERN = r"The sum result is (-?[0-9]+(?:\.[0-9]+)?)"


def windowed_service_metrics(df: DataFrame, ts: str = "start_time", key: str = "function_name",
                             period: str = "300 seconds", duration: str = "duration_ms",
                             error: str = "is_error", watermark: str | None = None) -> DataFrame:
    """Mean duration, invocations and errors per key and tumbling period aligned to the epoch.

    On a stream pass ``watermark`` (for example "10 minutes"): a period is emitted once the
    watermark passes its end, and rows later than that are dropped.
    """
    src = df.withWatermark(ts, watermark) if watermark else df
    out = src.groupBy(F.col(key), F.window(F.col(ts), period).alias("__w")).agg(
        F.avg(duration).alias("avg_duration_ms"),
        F.count(F.lit(1)).alias("invocations"),
        F.count_if(F.col(error)).alias("errors"))
    return out.select(key, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
                      "avg_duration_ms", "invocations", "errors")


def error_rate_alarm(metrics: DataFrame, threshold: float = 1.0) -> DataFrame:
    """error_rate = errors / invocations * 100 and a breach flag when strictly above threshold;
    a period without invocations never breaches."""
    rate = F.try_divide(F.col("errors") * F.lit(100.0), F.col("invocations"))
    return metrics.select("function_name", "window_start", "invocations", "errors",
                          rate.alias("error_rate"),
                          F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("breach"))


def alarm_episodes(alarms: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Merge breaching periods of a function that follow each other directly into one episode, with
    its length, calls, errors and highest error rate. A period without calls ends an episode."""
    episodes = merge_runs(alarms.where("breach"), ["function_name"], "window_start", period_seconds, start="episode_start", end="__last",
                          sums={"periods": F.lit(1), "invocations": F.col("invocations"), "errors": F.col("errors")},
                          maxima={"peak_error_rate": F.col("error_rate")})
    end = F.timestamp_micros(F.unix_micros("__last") + period_seconds * 1_000_000)
    return episodes.select("function_name", "episode_start", end.alias("episode_end"), "periods", "invocations", "errors", "peak_error_rate")


def extract_log_values(logs: DataFrame, pattern: str = SUM_RESULT_PATTERN, column: str = "log_message",
                       name: str = "sum_result") -> DataFrame:
    """Rows whose log line matches ``pattern`` with the captured number as a double."""
    return (logs.where(F.col(column).rlike(pattern))
            .withColumn(name, F.regexp_extract(F.col(column), pattern, 1).try_cast("double")))


def duration_percentiles(df: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Approximate p50, p90 and p99 duration per function and UTC day, with the call count."""
    agg = df.groupBy("function_name", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("duration_ms").alias("__n"),
        quantile_column("duration_ms", [0.5, 0.9, 0.99], rel_error).alias("__p"))
    return agg.where(F.col("__n") > 0).select(
        "function_name", "day", "calls", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"),
        F.col("__p")[2].alias("p99"))
