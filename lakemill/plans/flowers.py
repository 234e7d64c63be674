"""Flower measurement queries: class sizes, mean petal lengths and the class with the widest sepals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemill.operators import relational as ops
from lakemill.session import run_concurrently
from lakemill.sources.files import read_csv_typed, read_table


def flower_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured flowers per class; flowers without a class are a group of their own."""
    return ops.count_by(read_table(spark, tables_dir, "flowers"), "class")


def mean_petal_length_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the known petal lengths per class."""
    return ops.mean_by(read_table(spark, tables_dir, "flowers"), "class", "petal_length")


def widest_sepal_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class with the largest mean sepal width, the first by name among equals."""
    return ops.best_group(read_table(spark, tables_dir, "flowers"), "class", "sepal_width", "avg_sepal_width")


FLOWER_SCHEMA = "sepal_length float, sepal_width float, petal_length float, petal_width float, class string"


def flower_report_job(spark: SparkSession, csv_path: str, out: str) -> dict[str, DataFrame]:
    """Read measurements from comma-separated text without a header and report the class sizes, mean
    petal lengths and the class with the widest sepals.

    The text is parsed once: the rows read are written to ``out/flowers``, which each report reads,
    and the reports to folders beside it. Returns all four tables by name.
    """
    out = out.rstrip("/")
    read_csv_typed(spark, csv_path, FLOWER_SCHEMA).write.mode("overwrite").parquet(f"{out}/flowers")
    rows = spark.read.parquet(f"{out}/flowers")
    reports = {"flower_class_counts": ops.count_by(rows, "class"), "mean_petal_length_by_class": ops.mean_by(rows, "class", "petal_length"),
               "widest_sepal_class": ops.best_group(rows, "class", "sepal_width", "avg_sepal_width")}
    run_concurrently(partial(report.write.mode("overwrite").parquet, f"{out}/{name}") for name, report in reports.items())
    return {name: spark.read.parquet(f"{out}/{name}") for name in ("flowers", *reports)}


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

FLOWER_CLASS_COUNTS_SQL = "SELECT class, count(*) AS count FROM flowers GROUP BY class"

MEAN_PETAL_LENGTH_BY_CLASS_SQL = "SELECT class, avg(petal_length) AS avg_petal_length FROM flowers GROUP BY class"

FLOWERS_SQL = "SELECT * FROM flowers"

WIDEST_SEPAL_CLASS_SQL = """
SELECT class, avg(sepal_width) AS avg_sepal_width FROM flowers
WHERE class IS NOT NULL AND sepal_width IS NOT NULL GROUP BY class
ORDER BY avg_sepal_width DESC, class LIMIT 1"""
