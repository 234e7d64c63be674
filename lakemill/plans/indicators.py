"""Country indicator queries and the indicator series job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakemill.operators import reshape
from lakemill.operators.relational import conflicting_values, dedupe_by_key, filter_in, filter_observed_range
from lakemill.session import fresh_dir, table_path
from lakemill.sources.files import read_csv_partitioned, write_csv_partitioned

# Indicator codes kept by default: GDP in current dollars, population growth, health spending.
DEFAULT_CODES = ("NY.GDP.MKTP.CD", "SP.POP.GROW", "SH.XPD.CHEX.GD.ZS")

ID_COLUMNS = ["country_name", "country_code", "indicator_name", "indicator_code"]
SERIES_SCHEMA = ("country_name string, country_code string, indicator_code string, value double, "
                 "indicator_name string, year int")


def _indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "indicators"))


def clean_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator table with every year cell turned into a number (wide shape kept)."""
    df = _indicators(spark, tables_dir)
    return reshape.clean_numeric_strings(df).select(*ID_COLUMNS, *reshape.year_columns(df))


def indicator_series_frame(wide: DataFrame, codes: Sequence[str] = DEFAULT_CODES,
                           lo: int = 1960, hi: int = 2024) -> DataFrame:
    """Keep the listed codes, clean the year cells, unpivot, keep observed years and one row per
    (country, indicator, year). The code filter runs first so it reaches the scan."""
    kept = filter_in(wide, "indicator_code", codes)
    long = reshape.unpivot_years(reshape.clean_numeric_strings(kept), ID_COLUMNS)
    observed = filter_observed_range(long, "year", "value", lo, hi)
    return dedupe_by_key(observed, ["country_code", "indicator_code", "year"],
                         order=["value", "country_name", "indicator_name"])


def indicator_series_job(spark: SparkSession, wide: DataFrame, out: str,
                         codes: Sequence[str] = DEFAULT_CODES, mode: str = "append") -> DataFrame:
    """Write the long series as header CSV partitioned by indicator name and year; return it read back."""
    series = indicator_series_frame(wide, codes)
    write_csv_partitioned(series, out, ["indicator_name", "year"], mode=mode)
    back = read_csv_partitioned(spark, out, SERIES_SCHEMA, ["indicator_name", "year"])
    return back.select("country_name", "country_code", "indicator_name", "indicator_code", "year", "value")


def country_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDP, population growth and health spending side by side for each country and year."""
    return reshape.country_year_panel(indicator_series_frame(_indicators(spark, tables_dir)))


def indicator_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries, indicators and years for which the rows of the table disagree on the number."""
    long = reshape.unpivot_years(reshape.clean_numeric_strings(_indicators(spark, tables_dir)), ID_COLUMNS)
    return conflicting_values(filter_observed_range(long, "year", "value", 1960, 2024), ["country_code", "indicator_code", "year"], "value")


def indicator_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the indicator series job into a fresh folder and return the written rows."""
    return indicator_series_job(spark, _indicators(spark, tables_dir), fresh_dir(spark, "indicator_series"))


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

_YEARS = [f"y{y}" for y in range(1960, 2025)]
_CELL = r"^'?\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _cell_sql(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{_CELL.replace(chr(39), chr(39) * 2)}', 1), '') AS DOUBLE)"


CLEAN_NUMERIC_CELLS_SQL = ("SELECT country_name, country_code, indicator_name, indicator_code, "
                           + ", ".join(f"{_cell_sql(c)} AS {c}" for c in _YEARS) + " FROM indicators")

INDICATOR_CONFLICTS_SQL = f"""
WITH w AS ({CLEAN_NUMERIC_CELLS_SQL}), l AS (UNPIVOT w ON {', '.join(_YEARS)} INTO NAME ycol VALUE value)
SELECT country_code, indicator_code, CAST(substr(ycol, 2) AS INTEGER) AS year, count(DISTINCT value) AS distinct_values,
       min(value) AS low, max(value) AS high
FROM l WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT value) > 1"""

INDICATOR_SERIES_SQL = f"""
WITH w AS ({CLEAN_NUMERIC_CELLS_SQL}
           WHERE indicator_code IN ({', '.join(f"'{c}'" for c in DEFAULT_CODES)})),
l AS (UNPIVOT w ON {', '.join(_YEARS)} INTO NAME ycol VALUE value),
k AS (SELECT country_name, country_code, indicator_name, indicator_code,
             CAST(substr(ycol, 2) AS INTEGER) AS year, value FROM l
      WHERE value IS NOT NULL AND CAST(substr(ycol, 2) AS INTEGER) BETWEEN 1960 AND 2024),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                                   ORDER BY value, country_name, indicator_name) AS rn FROM k)
SELECT country_name, country_code, indicator_name, indicator_code, year, value FROM r WHERE rn = 1"""

COUNTRY_YEAR_PANEL_SQL = f"""
WITH s AS ({INDICATOR_SERIES_SQL}),
p AS (SELECT country_code, year, min(country_name) AS country_name,
             max(value) FILTER (WHERE indicator_code = 'NY.GDP.MKTP.CD') AS gdp,
             max(value) FILTER (WHERE indicator_code = 'SP.POP.GROW') AS population_growth,
             max(value) FILTER (WHERE indicator_code = 'SH.XPD.CHEX.GD.ZS') AS health_share
      FROM s GROUP BY country_code, year)
SELECT *, gdp * health_share / 100 AS health_spending FROM p"""
