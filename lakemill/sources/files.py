"""File readers and writers.

Readers return lazy DataFrames so filters and projections reach the scan. Writers never change
the session's shuffle width; clustering before a partitioned write uses the ``rebalance`` hint, so
adaptive execution can split a hot partition value across several tasks instead of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakemill.session import table_path


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet file or folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Embedded quotes are doubled, as spreadsheet programs do, and outer spaces belong to the text.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _ends_in_crlf(spark: SparkSession, path: str) -> bool:
    """Whether the first record ends in a carriage return and a line feed."""
    quotes = 0
    for row in spark.read.option("lineSep", "\n").text(path).take(100):
        quotes += row.value.count('"')
        if quotes % 2 == 0:  # no quoted text is open, so the record is complete
            return row.value.endswith("\r")
    return False


def _read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool, line_breaks: bool, crlf: bool,
              keys: Sequence[str] = ()) -> DataFrame:
    # Spark can't tell a quoted empty text from a missing one, but it can put a mark in its place.
    # The mark is new for every read, so no text can equal it.
    mark = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).options(header=header, emptyValue=mark, multiLine=line_breaks)
    if line_breaks and not crlf:
        reader = reader.option("lineSep", "\n")
    rows = reader.csv(path)
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType) and f.name not in keys]
    return rows.replace(mark, "", subset=texts) if texts else rows


def read_csv_inferred(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Comma-separated text with a header row; types are inferred in an extra pass over the input.

    This and the other readers give every text back as :func:`write_csv` got it: quotes, commas,
    outer spaces and line breaks stay, and empty text is not null. As line breaks may be part of a
    text, each file is one task; pass ``line_breaks=False`` for large files without such texts.
    """
    crlf = line_breaks and _ends_in_crlf(spark, path)
    inference = spark.read.options(**CSV_OPTIONS).options(inferSchema=True, multiLine=line_breaks)
    schema = (inference if crlf or not line_breaks else inference.option("lineSep", "\n")).csv(path).schema
    return _read_csv(spark, path, schema, True, line_breaks, crlf)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = True) -> DataFrame:
    """No header row; the caller declares the columns. Blank lines give no row."""
    return _read_csv(spark, path, schema, False, line_breaks, line_breaks and _ends_in_crlf(spark, path))


def read_csv_strings(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Header row; every column is text."""
    crlf = line_breaks and _ends_in_crlf(spark, path)
    schema = spark.read.options(**CSV_OPTIONS).csv(path).schema
    return _read_csv(spark, path, schema, True, line_breaks, crlf)


def read_text_lines(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    """One row per line in column ``text``.

    With ``line_numbers`` each file is read whole and split, giving ``(doc, line_no, text)`` with
    the file path as ``doc`` and 0-based line numbers; the order of lines is then explicit and
    does not depend on how the files were split into tasks. A file is one task in that mode.
    """
    if not line_numbers:
        return spark.read.text(path).withColumnRenamed("value", "text")
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.input_file_name().alias("doc"),
                        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("line_no", "text"))


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A small literal table (for lookups joined to large tables)."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``query`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows; running twice stores them twice."""
    df.write.mode("append").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, keys: Sequence[str],
                              mode: str = "append") -> None:
    """One folder per key value; rows are clustered by the keys first."""
    df.hint("rebalance", *keys).write.mode(mode).partitionBy(*keys).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "append", header: bool = True) -> None:
    """Comma-separated text, by default with a header; embedded quotes are doubled, as spreadsheet readers expect."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("header", header).csv(path)


def write_csv_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "append",
                          sort_within: Sequence[str | Column] = (), cluster: bool = True) -> None:
    """Header CSV with one sub-folder per key value.

    With ``cluster`` the rows are first clustered by the keys (``rebalance``, which adaptive
    execution splits for a hot key) so each folder gets few files; pass ``cluster=False`` when
    ``df`` is already clustered by the keys. Partition values with spaces, commas, slashes or
    percent signs are escaped in the folder name and read back unchanged.
    """
    out = df.hint("rebalance", *keys) if cluster else df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    # Overwrite replaces only the key values present in ``df``, never the whole folder.
    out.write.mode(mode).options(**CSV_OPTIONS).option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*keys).csv(path)


def read_csv_partitioned(spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str] = ()) -> DataFrame:
    """Read back what :func:`write_csv_partitioned` wrote, with declared types. ``keys`` names the
    columns that come from folder names, so filters on them skip folders."""
    return _read_csv(spark, path, schema, True, True, False, keys)
