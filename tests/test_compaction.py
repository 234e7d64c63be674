"""Merging small files: rows, stops, and tables that need nothing."""

import os
from collections import Counter

import pytest

from lakemill.sources import compaction

SCHEMA = "n long, name string, day string"
SIZES = dict(aim=6000, small=3000)


def add(spark, path, first, files=6):
    """Rows of three days, each day in several small files; a row per file is repeated."""
    rows = [(i, f"name {i}", [None, "2025-01-01", "a b+c%2F/é"][i % 3]) for i in range(first, first + 300)]
    spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(files).write.mode("append").partitionBy("day").parquet(path)


def rows_of(spark, path):
    return Counter(map(tuple, spark.read.schema(SCHEMA).parquet(path).collect()))


def listing(path):
    return {(os.path.relpath(folder, path), name): os.path.getsize(os.path.join(folder, name))
            for folder, _, names in os.walk(path) if compaction.WORK not in folder for name in names if name.endswith(".parquet")}


def small_files_by_folder(path):
    return Counter(folder for (folder, _), size in listing(path).items() if size < SIZES["small"])


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "a table+%41")
    add(spark, path, 0)
    return path


def test_small_files_are_merged_and_then_left_alone(spark, table):
    before = rows_of(spark, table)
    assert compaction.merge_small_files(spark, table, **SIZES) >= 18
    assert rows_of(spark, table) == before
    assert max(small_files_by_folder(table).values(), default=0) <= 1
    kept = listing(table)
    assert compaction.merge_small_files(spark, table, **SIZES) == 0 and listing(table) == kept
    add(spark, table, 1000)
    before = rows_of(spark, table)
    assert compaction.merge_small_files(spark, table, **SIZES) > 0
    assert rows_of(spark, table) == before and max(small_files_by_folder(table).values(), default=0) <= 1


@pytest.mark.parametrize("step", ["write", "list", 0, 1, 9, 19])
def test_a_stop_at_any_point_is_harmless(spark, table, monkeypatch, step):
    before, plain = rows_of(spark, table), compaction._rename
    left = [step]

    def stops(session, path, moves):
        for move in moves:
            if left[0] == 0:
                raise KeyboardInterrupt
            left[0] -= 1
            plain(session, path, [move])

    with monkeypatch.context() as m:
        m.setattr(compaction, "RENAMES_AT_ONCE", 1)
        if step == "write":
            m.setattr(compaction, "list_dir", lambda *_: 1 / 0)
            m.setattr(compaction, "finish_stopped_runs", lambda *_: None)
        elif step == "list":
            m.setattr(compaction, "_switch", lambda *_: 1 / 0)
        else:
            m.setattr(compaction, "_rename", stops)
        with pytest.raises((KeyboardInterrupt, ZeroDivisionError)):
            compaction.merge_small_files(spark, table, **SIZES)
    if isinstance(step, str):
        assert rows_of(spark, table) == before
    assert not rows_of(spark, table) - before
    compaction.merge_small_files(spark, table, **SIZES)
    assert rows_of(spark, table) == before and max(small_files_by_folder(table).values(), default=0) <= 1


def test_runs_of_few_files_come_to_the_same(spark, table, monkeypatch):
    before = rows_of(spark, table)
    monkeypatch.setattr(compaction, "FILES_PER_RUN", 7)
    compaction.merge_small_files(spark, table, **SIZES)
    assert rows_of(spark, table) == before and max(small_files_by_folder(table).values(), default=0) <= 1


def test_a_folder_without_subfolders(spark, tmp_path):
    path = str(tmp_path / "flat")
    spark.range(100).repartition(5).write.parquet(path)
    assert compaction.merge_small_files(spark, path) == 5
    assert len(listing(path)) == 1 and spark.read.parquet(path).count() == 100
