"""Merge the small files of a partitioned Parquet table without losing or doubling rows.

A run first writes the merged files to a hidden folder of the table, then a list of all renames
that put them in the place of the small ones, and only then renames. A run that stops before its
list is complete has changed nothing; one that stops later is finished by the next run, as a
rename that was already done is skipped. Nothing is deleted: the replaced files stay under
``_merged/<run>/replaced`` until the storage's retention rules expire them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemill.session import list_dir, path_exists, run_concurrently

MIB = 1 << 20
#: Hidden folder of the table, which readers skip.
WORK = "_merged"
#: Small files merged by one run at most, which bounds its list of renames; runs follow each other.
FILES_PER_RUN = 20_000
RENAMES_AT_ONCE = 16


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file of a table: ``path``, ``folder`` (within the table), ``name`` and ``length``.
    Only the listing is read, not the files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    inside = F.expr(f"substring(path, {len(root) + 2})")
    return files.select("path", F.regexp_extract(inside, r"^(.*?)/?[^/]*$", 1).alias("folder"), F.regexp_extract("path", "[^/]+$", 0).alias("name"), "length")


def planned_merges(files: DataFrame, aim: int = 128 * MIB, small: int = 64 * MIB) -> DataFrame:
    """Small files to merge, with the number ``part`` of the group they go to in their folder.

    Groups reach ``aim`` bytes or more, but for the last one of a folder. A folder with two small
    files or more always has one to merge, so runs end with one small file a folder at most.
    """
    in_order = Window.partitionBy("folder").orderBy("length", "path")
    before = F.sum("length").over(in_order) - F.col("length")
    grouped = files.where(F.col("length") < small).withColumn("part", F.floor(before / aim))
    return grouped.withColumn("together", F.count(F.lit(1)).over(Window.partitionBy("folder", "part"))).where("together > 1").drop("together")


def _rename(spark: SparkSession, path: str, moves: list[tuple[str, str]]) -> None:
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for old, new in moves:
        source, target = (jvm.org.apache.hadoop.fs.Path(f"{path}/{p}") for p in (old, new))
        if not fs.exists(source):  # done before a stop
            continue
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")


def _switch(spark: SparkSession, path: str, run: str) -> None:
    """Carry out the list of renames of a run and mark it as done."""
    moves = [(r.old, r.new) for r in spark.read.schema("old string, new string").json(f"{path}/{WORK}/{run}/moves").collect()]
    # All of a folder's small files go before its merged ones come, so no row is ever seen twice.
    for side in ([m for m in moves if not m[0].startswith(WORK)], [m for m in moves if m[0].startswith(WORK)]):
        run_concurrently(lambda part=side[i::RENAMES_AT_ONCE]: _rename(spark, path, part) for i in range(min(RENAMES_AT_ONCE, len(side))))
    _rename(spark, path, [(f"{WORK}/{run}/moves", f"{WORK}/{run}/moves_done")])


def finish_stopped_runs(spark: SparkSession, path: str) -> None:
    """Complete the switch of runs that stopped within it."""
    for run in list_dir(spark, f"{path}/{WORK}"):
        if path_exists(spark, f"{path}/{WORK}/{run}/moves/_SUCCESS"):
            _switch(spark, path, run)


def _merge_once(spark: SparkSession, path: str, schema: StructType | None, aim: int, small: int) -> int:
    chosen = planned_merges(table_files(spark, path), aim, small).orderBy("folder", "part", "path").limit(FILES_PER_RUN).collect()
    groups: dict[tuple[str, int], list] = {}
    for file in chosen:
        groups.setdefault((file.folder, file.part), []).append(file)
    groups = {key: files for key, files in groups.items() if len(files) > 1}  # the limit may cut off a group's rest
    if not groups:
        return 0
    run = uuid.uuid4().hex
    work = f"{path}/{WORK}/{run}"
    place = spark.createDataFrame([(f.path, i) for i, files in enumerate(groups.values()) for f in files], "__path string, __to int")
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", "true")
    rows = reader.option("recursiveFileLookup", "true").parquet(*[f.path for files in groups.values() for f in files])
    dealt = rows.withColumn("__path", F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))).join(F.broadcast(place), "__path").drop("__path")
    # a group is one task's and so one file
    dealt.repartition("__to").write.option("maxRecordsPerFile", 0).partitionBy("__to").parquet(f"{work}/new")
    if rows.count() != spark.read.parquet(f"{work}/new").count():
        raise RuntimeError(f"merged files under {work} don't hold all rows; the table is unchanged")

    moves = []
    for i, ((folder, _), files) in enumerate(groups.items()):
        inside = f"{folder}/" if folder else ""
        moves += [(f"{inside}{f.name}", f"{WORK}/{run}/replaced/{inside}{f.name}") for f in files]
        moves += [(f"{WORK}/{run}/new/__to={i}/{name}", f"{inside}{name}") for name in list_dir(spark, f"{work}/new/__to={i}") if name.endswith(".parquet")]
    spark.createDataFrame(moves, "old string, new string").coalesce(1).write.json(f"{work}/moves")
    _switch(spark, path, run)
    return sum(map(len, groups.values()))


def merge_small_files(spark: SparkSession, path: str, schema: StructType | None = None, aim: int = 128 * MIB, small: int = 64 * MIB) -> int:
    """Merge the small files within each folder of a Parquet table; returns how many were replaced.

    Afterwards no folder has two files under ``small`` bytes. Folders without two small files keep
    their files, and a second run changes nothing. Files added meanwhile are left for the next run.
    ``schema`` declares the files' columns (without those in folder names); by default it is merged
    from the files. While a folder is switched, readers may miss rows but never see them twice.
    """
    path = path.rstrip("/")
    if path_exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream, whose log names its files")
    finish_stopped_runs(spark, path)
    replaced = 0
    while merged := _merge_once(spark, path, schema, aim, small):
        replaced += merged
    return replaced
