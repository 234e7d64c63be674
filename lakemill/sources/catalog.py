"""Catalog registration: external tables over existing files, partition discovery with schema
updates, and partition-pruned scans."""

from __future__ import annotations

import fnmatch
import logging
import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Partitions registered per ALTER TABLE statement.
PARTITIONS_PER_STATEMENT = 500


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _qualified(name: str) -> str:
    return ".".join(_quote(part) for part in name.split("."))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_partition_dirs(spark: SparkSession, path: str, keys: Sequence[str],
                        exclude: Sequence[str] = ()) -> list[tuple[dict[str, str], str]]:
    """Partition folders ``k1=v1/k2=v2/...`` under ``path`` as (values, location), skipping
    hidden folders and relative paths that match an ``exclude`` glob."""
    fs, root = _fs(spark, path)
    found: list[tuple[dict[str, str], str]] = []

    def walk(hpath, depth: int, values: dict[str, str], rel: str) -> None:
        if depth == len(keys):
            if not any(fnmatch.fnmatch(rel, pat) or fnmatch.fnmatch(rel + "/", pat) for pat in exclude):
                found.append((dict(values), hpath.toString()))
            return
        if not fs.exists(hpath):
            return
        for status in fs.listStatus(hpath):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            if name.startswith(("_", ".")) or "=" not in name:
                continue
            key, raw = name.split("=", 1)
            if key.lower() != keys[depth].lower():
                continue
            walk(status.getPath(), depth + 1, {**values, keys[depth]: unquote(raw)},
                 f"{rel}/{name}" if rel else name)

    walk(root, 0, {}, "")
    return found


def register_external_table(spark: SparkSession, name: str, path: str, schema: StructType,
                            partition_cols: Sequence[str] = (), fmt: str = "parquet",
                            exclude: Sequence[str] = ()) -> DataFrame:
    """Create the database if missing and an external table with declared columns over ``path``,
    then register its partitions. On a rerun, declared columns the table lacks are added and new
    partition folders registered. Returns the table."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.split('.')[0])}")
    part = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_cols)})" if partition_cols else ""
    if spark.catalog.tableExists(name):
        current = {f.name.lower() for f in spark.table(name).schema.fields}
        new = [f for f in schema.fields if f.name.lower() not in current and f.name not in partition_cols]
        if new:
            spark.sql(f"ALTER TABLE {_qualified(name)} ADD COLUMNS ({_ddl(StructType(new))})")
    else:
        spark.sql(f"CREATE TABLE {_qualified(name)} ({_ddl(schema)}) USING {fmt}{part} LOCATION {_literal(path)}")
    if partition_cols:
        sync_partitions(spark, name, path, partition_cols, exclude)
    return spark.table(name)


def sync_partitions(spark: SparkSession, name: str, path: str, partition_cols: Sequence[str],
                    exclude: Sequence[str] = ()) -> dict[str, int]:
    """Register partition folders not yet in the catalog; folders that disappeared are only
    reported, never dropped (as a crawler that logs deletions would)."""
    on_disk = list_partition_dirs(spark, path, partition_cols, exclude)
    known = {tuple(sorted(_parse_spec(r[0]).items())) for r in spark.sql(
        f"SHOW PARTITIONS {_qualified(name)}").collect()}
    seen = set()
    specs = []
    for values, location in on_disk:
        spec_key = tuple(sorted(values.items()))
        seen.add(spec_key)
        if spec_key in known:
            continue
        spec = ", ".join(f"{_quote(k)} = {_literal(v)}" for k, v in values.items())
        specs.append(f"PARTITION ({spec}) LOCATION {_literal(location)}")
    for i in range(0, len(specs), PARTITIONS_PER_STATEMENT):
        chunk = " ".join(specs[i:i + PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {_qualified(name)} ADD IF NOT EXISTS {chunk}")
    added = len(specs)
    missing = [dict(k) for k in known - seen]
    for spec in missing:
        log.warning("partition %s of %s no longer exists on storage; kept in the catalog", spec, name)
    return {"added": added, "missing": len(missing)}


def _parse_spec(spec: str) -> dict[str, str]:
    out = {}
    for part in spec.split("/"):
        k, v = part.split("=", 1)
        out[k] = unquote(v)
    return out


def _excluded_files(spark: SparkSession, path: str, exclude: Sequence[str]) -> str:
    """Regular expression for the locations of files under ``path`` whose relative path, or that of
    a folder above them, matches an ``exclude`` glob."""
    fs, root = _fs(spark, path)
    base = re.sub("^file:/+", "file:/+", re.escape(fs.makeQualified(root).toUri().toString().rstrip("/")))
    globs = "|".join(fnmatch.translate(quote(pattern.rstrip("/"), safe="/*?[]!=,:@&+$;~'()")).removesuffix(r"\Z") for pattern in exclude)
    return f"^{base}/(?:{globs})(?:/.*)?$"


def _discover_without(spark: SparkSession, name: str, path: str, fmt: str, exclude: Sequence[str],
                      options: dict) -> DataFrame:
    """A table ``<name>_files`` over all files, and ``name`` as a view that leaves out the excluded
    ones. Spark applies the view's condition when it lists files, so it never opens those."""
    pattern = _excluded_files(spark, path, exclude)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles()
    kept = [unquote(file) for file in listed if not re.match(pattern, file)]  # they come encoded as URLs
    discover_table(spark, f"{name}_files", path, fmt, options=options, files=kept)
    spark.sql(f"CREATE OR REPLACE VIEW {_qualified(name)} AS SELECT * FROM {_qualified(name + '_files')} "
              f"WHERE NOT _metadata.file_path RLIKE {_literal(pattern)}")
    return spark.table(name)


def discover_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partition_cols: Sequence[str] = (), exclude: Sequence[str] = (),
                   options: dict | None = None, files: Sequence[str] = ()) -> DataFrame:
    """Infer a table's schema from its files and register or update it.

    New columns are added to an existing table, columns gone from the files are only logged, and
    partitions inherit the table's schema. New partition folders are registered; excluded ones
    are skipped. Without partition columns, ``exclude`` applies to files and folders, and ``name``
    becomes a view over the table ``<name>_files``. ``files`` limits what the schema is inferred
    from.
    """
    if exclude and not partition_cols:
        return _discover_without(spark, name, path, fmt, exclude, dict(options or {}))
    opts = dict(options or {})
    if not partition_cols:
        opts.setdefault("recursiveFileLookup", "true")
    if fmt == "parquet":
        opts.setdefault("mergeSchema", "true")
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("inferSchema", "true")
    inferred = spark.read.format(fmt).options(**opts).load(list(files) or path).schema
    data_fields = [f for f in inferred.fields if f.name not in set(partition_cols)]
    part_fields = [f for c in partition_cols for f in inferred.fields if f.name == c]
    if not spark.catalog.tableExists(name):
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.split('.')[0])}")
        schema = StructType(data_fields + part_fields)
        part = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_cols)})" if partition_cols else ""
        extra = "".join(f", {_literal(k)} {_literal(v)}" for k, v in opts.items() if k != "mergeSchema")
        opt_sql = f" OPTIONS ({extra[2:]})" if extra else ""
        spark.sql(f"CREATE TABLE {_qualified(name)} ({_ddl(schema)}) USING {fmt}{opt_sql}{part} "
                  f"LOCATION {_literal(path)}")
    else:
        current = {f.name.lower() for f in spark.table(name).schema.fields}
        new = [f for f in data_fields if f.name.lower() not in current]
        if new:
            spark.sql(f"ALTER TABLE {_qualified(name)} ADD COLUMNS ({_ddl(StructType(new))})")
        gone = current - {f.name.lower() for f in inferred.fields}
        if gone:
            log.warning("columns %s of %s are no longer in its files; kept in the catalog", sorted(gone), name)
        spark.catalog.refreshTable(name)
    if partition_cols:
        sync_partitions(spark, name, path, partition_cols, exclude)
    return spark.table(name)


def read_catalog_table(spark: SparkSession, name: str, predicate: Column | str | None = None) -> DataFrame:
    """Scan a named table; a predicate on partition columns prunes partitions before any read."""
    df = spark.table(name)
    return df.where(predicate) if predicate is not None else df


def scan_date_range(spark: SparkSession, name: str, first_date: str | None = None,
                    last_date: str | None = None, column: str = "pickup_date") -> DataFrame:
    """Rows whose date text lies in [first_date, last_date] (inclusive, compared as text)."""
    cond = F.lit(True)
    if first_date is not None:
        cond = cond & (F.col(column) >= F.lit(first_date))
    if last_date is not None:
        cond = cond & (F.col(column) <= F.lit(last_date))
    return read_catalog_table(spark, name, cond)
