"""Wide-to-long reshaping and text-to-number clean-up of year columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.numeric import clean_numeric_text

# A year column: "y" (either case) and four digits, or four digits alone (y1960 or 1960).
YEAR_COLUMN = re.compile(r"^[yY]?(\d{4})$")


def year_columns(df: DataFrame) -> list[str]:
    """Names of the year columns, in table order."""
    return [c for c in df.columns if YEAR_COLUMN.match(c)]


def clean_numeric_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Text cells -> doubles (blank null, one leading apostrophe dropped, non-numbers null), all
    columns in a single projection."""
    cols = list(cols) if cols is not None else year_columns(df)
    return df.withColumns({c: clean_numeric_text(F.col(c)) for c in cols})


def unpivot_years(df: DataFrame, ids: Sequence[str], value: str = "value") -> DataFrame:
    """Every year column becomes a (year int, value) row; nulls are kept."""
    cols = year_columns(df)
    long = df.unpivot(list(ids), cols, "__year_col", value)
    # Column name -> year, decided once from the schema instead of per row.
    years = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(int(YEAR_COLUMN.match(c).group(1))))])
    return long.select(*ids, years[F.col("__year_col")].alias("year"), value)


# Panel column of each indicator: GDP in current dollars, population growth, health spending in percent of GDP.
PANEL_INDICATORS = {"NY.GDP.MKTP.CD": "gdp", "SP.POP.GROW": "population_growth", "SH.XPD.CHEX.GD.ZS": "health_share"}


def country_year_panel(series: DataFrame) -> DataFrame:
    """Long rows (one per country, indicator and year) -> one row per country and year with a column
    per indicator, and health spending in dollars. The columns are known, so no pass looks for them."""
    wide = (series.groupBy("country_code", "year").pivot("indicator_code", list(PANEL_INDICATORS))
            .agg(F.min("country_name").alias("name"), F.max("value").alias("value")))
    values = [F.col(f"`{code}_value`").alias(name) for code, name in PANEL_INDICATORS.items()]
    name = F.least(*[F.col(f"`{code}_name`") for code in PANEL_INDICATORS]).alias("country_name")
    return wide.select("country_code", "year", name, *values).withColumn("health_spending", F.col("gdp") * F.col("health_share") / 100)
