"""Passenger queries, the passenger report job and the quality-gated load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import passengers as ops
from lakemill.operators import quality
from lakemill.session import fresh_dir, run_concurrently, table_path
from lakemill.sources.catalog import discover_table
from lakemill.sources.files import append_parquet, write_csv


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "passengers"))


def _banded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.age_bands(ops.clean_passengers(_raw(spark, tables_dir)))


def clean_load(spark: SparkSession, raw: DataFrame, out: str, mode: str = "append") -> DataFrame:
    """Write the cleaned manifest to a Parquet folder, by default beside what it holds, and return
    the folder's contents."""
    ops.clean_passengers(raw).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def passenger_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned manifest to a fresh Parquet folder and return its rows."""
    return clean_load(spark, _raw(spark, tables_dir), fresh_dir(spark, "passenger_clean_load"))


def passenger_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned passengers with their age band."""
    return _banded(spark, tables_dir)


def survival_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival counts and rate per age band."""
    return ops.survival_by_age_band(_banded(spark, tables_dir))


def survival_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival counts, mean fare and rate per class, ascending."""
    return ops.survival_by_class(_banded(spark, tables_dir))


def survival_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival counts and rate per recorded sex value."""
    return ops.survival_by_sex(_banded(spark, tables_dir))


def survival_by_family_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival counts and rate per family size, ascending."""
    return ops.survival_by_family_size(_banded(spark, tables_dir))


def passenger_rule_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per quality rule over the banded passengers."""
    return quality.rule_outcomes(_banded(spark, tables_dir))


def passenger_row_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banded passengers with the rules each row fails and its verdict."""
    return quality.row_outcomes(_banded(spark, tables_dir))


def passenger_reports_job(spark: SparkSession, raw: DataFrame, out: str, mode: str = "append") -> DataFrame:
    """Clean manifest written to ``out/clean`` in the same mode; read back, banded and written with the four
    survival tables as header CSV, one folder each. Returns the banded rows."""
    cleaned = clean_load(spark, raw, f"{out}/clean", mode)
    banded = ops.age_bands(cleaned)
    writes = [partial(write_csv, banded, f"{out}/passenger_age_bands", mode)]
    for name, build in (("survival_by_age_band", ops.survival_by_age_band),
                        ("survival_by_class", ops.survival_by_class),
                        ("survival_by_sex", ops.survival_by_sex),
                        ("survival_by_family_size", ops.survival_by_family_size)):
        writes.append(partial(write_csv, build(banded).coalesce(1), f"{out}/{name}", mode))
    run_concurrently(writes)
    return banded


def passenger_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the passenger report job into a fresh folder; return the banded rows."""
    return passenger_reports_job(spark, _raw(spark, tables_dir), fresh_dir(spark, "passenger_reports"))


def quality_gated_load_job(spark: SparkSession, source: str, out: str, rules=quality.PASSENGER_RULES,
                           key: str = "PassengerID", database: str = "passenger_quality",
                           rule_report: str | None = None) -> DataFrame:
    """Catalog the input, clean and band it, evaluate the rules (rule verdicts go to
    ``rule_report`` when given), append rows of keys with no failing row to ``out`` and catalog
    the output, in that order. Returns the kept rows."""
    raw = discover_table(spark, f"{database}.raw_passengers", source)
    banded = ops.age_bands(ops.clean_passengers(raw))
    if rule_report:
        quality.rule_outcomes(banded, rules).coalesce(1).write.mode("overwrite").parquet(rule_report)
    rows = quality.row_outcomes(banded, rules)
    kept = quality.gate_by_key(rows, key, F.col("DataQualityEvaluationResult") == "Failed")
    append_parquet(kept.select(*banded.columns), out)
    discover_table(spark, f"{database}.clean_passengers", out)
    return spark.read.parquet(out)


def quality_gated_passenger_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quality-gated load into a fresh folder; return the kept rows."""
    out = fresh_dir(spark, "quality_gated_passenger_load")
    db = "pq_" + out.rsplit("/", 1)[-1][:12]
    return quality_gated_load_job(spark, table_path(tables_dir, "passengers"), f"{out}/kept", database=db,
                                  rule_report=f"{out}/rule_outcomes")


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

_BANDED = """
    SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Fare, Embarked,
           CAST(SibSp + Parch + 1 AS INTEGER) AS family_size,
           CASE WHEN Age < 5 THEN 'baby' WHEN Age < 18 THEN 'teenagers' WHEN Age < 28 THEN 'youth'
                WHEN Age < 40 THEN 'adults' WHEN Age < 65 THEN 'middle-aged' ELSE 'elderly' END AS age_groups
    FROM passengers WHERE Age IS NOT NULL"""


def _rate(pos: str, total: str) -> str:
    """pos / total rounded half up at 4 places, in exact integer arithmetic."""
    return f"CAST(({pos} * 20000 + {total}) // (2 * {total}) AS DOUBLE) / 10000.0"


PASSENGER_CLEAN_LOAD_SQL = """
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Fare, Embarked,
       CAST(SibSp + Parch + 1 AS INTEGER) AS family_size
FROM passengers WHERE Age IS NOT NULL"""

PASSENGER_AGE_BANDS_SQL = _BANDED

SURVIVAL_BY_AGE_BAND_SQL = f"""
WITH b AS ({_BANDED}),
g AS (SELECT age_groups, COUNT(*) FILTER (WHERE Survived = 1) AS s, COUNT(*) FILTER (WHERE Survived = 0) AS n,
             COUNT(*) AS t FROM b GROUP BY 1)
SELECT age_groups, CAST(s AS BIGINT) AS Survivors, CAST(n AS BIGINT) AS Non_Survivors,
       CAST(t AS BIGINT) AS Total_People, {_rate('s', 't')} AS Survival_Rate FROM g"""

SURVIVAL_BY_CLASS_SQL = f"""
WITH b AS ({_BANDED}),
g AS (SELECT Pclass, COUNT(*) FILTER (WHERE Survived = 1) AS s, COUNT(*) FILTER (WHERE Survived = 0) AS n,
             COUNT(*) AS t, AVG(Fare) AS f FROM b GROUP BY 1)
SELECT Pclass, CAST(s AS BIGINT) AS Survivors, CAST(n AS BIGINT) AS Non_Survivors,
       CAST(t AS BIGINT) AS Total_Class_People, ROUND(f, 4) AS Average_Fare, {_rate('s', 't')} AS Survival_Rate
FROM g ORDER BY Pclass NULLS FIRST"""

SURVIVAL_BY_SEX_SQL = f"""
WITH b AS ({_BANDED}),
g AS (SELECT Sex, COUNT(*) AS t, COUNT(*) FILTER (WHERE Survived = 1) AS s FROM b GROUP BY 1)
SELECT Sex, CAST(t AS BIGINT) AS Total, CAST(s AS BIGINT) AS Survivors, {_rate('s', 't')} AS Survival_Rate FROM g"""

SURVIVAL_BY_FAMILY_SIZE_SQL = f"""
WITH b AS ({_BANDED}),
g AS (SELECT family_size, COUNT(*) AS t, COUNT(*) FILTER (WHERE Survived = 1) AS s FROM b GROUP BY 1)
SELECT family_size, CAST(t AS BIGINT) AS Total, CAST(s AS BIGINT) AS Survivors, {_rate('s', 't')} AS Survival_Rate
FROM g ORDER BY family_size NULLS FIRST"""

_RULE_FAILS = [
    ("ColumnExists \"PassengerID\"", "FALSE"),
    ("ColumnExists \"Survived\"", "FALSE"),
    ("ColumnExists \"Pclass\"", "FALSE"),
    ("ColumnExists \"Sex\"", "FALSE"),
    ("ColumnExists \"Embarked\"", "FALSE"),
    ("IsComplete \"PassengerID\"", "PassengerId IS NULL"),
    ("IsComplete \"Age\"", "Age IS NULL"),
    ("IsComplete \"Fare\"", "Fare IS NULL"),
    ("IsComplete \"Embarked\"", "Embarked IS NULL"),
    ("ColumnValues \"Age\" between 0 and 100", "COALESCE(NOT (Age > 0 AND Age < 100), TRUE)"),
    ("ColumnValues \"Survived\" in [0, 1]", "COALESCE(Survived NOT IN (0, 1), TRUE)"),
    ("ColumnValues \"Pclass\" in [1, 2, 3]", "COALESCE(Pclass NOT IN (1, 2, 3), TRUE)"),
    ("ColumnValues \"Embarked\" in [\"Q\", \"C\", \"S\"]", "COALESCE(Embarked NOT IN ('Q', 'C', 'S'), TRUE)"),
]


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


PASSENGER_RULE_OUTCOMES_SQL = f"""
WITH b AS ({_BANDED}),
r AS ({' UNION ALL '.join(
    f"SELECT {i} AS pos, {_sql_text(t)} AS rule, CAST(COUNT(*) FILTER (WHERE {f}) AS BIGINT) AS failed_rows FROM b"
    for i, (t, f) in enumerate(_RULE_FAILS))})
SELECT rule, CASE WHEN failed_rows = 0 THEN 'Passed' ELSE 'Failed' END AS outcome, failed_rows FROM r ORDER BY pos"""

_ROW_FAILS = "list_filter([" + ", ".join(
    f"CASE WHEN {f} THEN {_sql_text(t)} END" for t, f in _RULE_FAILS) + "], lambda x: x IS NOT NULL)"

PASSENGER_ROW_OUTCOMES_SQL = f"""
WITH b AS ({_BANDED}), r AS (SELECT *, {_ROW_FAILS} AS DataQualityRulesFail FROM b)
SELECT *, CASE WHEN len(DataQualityRulesFail) > 0 THEN 'Failed' ELSE 'Passed' END AS DataQualityEvaluationResult FROM r"""

QUALITY_GATED_PASSENGER_LOAD_SQL = f"""
WITH b AS ({_BANDED}), r AS (SELECT *, len({_ROW_FAILS}) > 0 AS failed FROM b),
ok AS (SELECT PassengerId FROM r WHERE PassengerId IS NOT NULL GROUP BY 1 HAVING NOT bool_or(failed))
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Fare, Embarked, family_size, age_groups
FROM r WHERE PassengerId IN (SELECT PassengerId FROM ok)"""
