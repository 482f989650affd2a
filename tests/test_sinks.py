"""Partition-level sinks: replace one partition, keep the others, append, read back."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators import quality
from tablewright.operators.quality import assert_primary_key
from tablewright.sources import (
    ProgressLog,
    append,
    overwrite_partitions,
    read_store,
    replace_table,
    scan_snapshot,
    write_partition,
)

SCHEMA = "k int, v string, p int"


def _rows(spark, root):
    return sorted(tuple(r) for r in read_store(spark, root, StructType.fromDDL(SCHEMA)).collect())


def test_write_partition_replaces_even_with_nothing(spark, store):
    data = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    replace_table(data, store, ["p"])
    write_partition(spark.createDataFrame([], SCHEMA), store, "p", 1)
    assert _rows(spark, store) == [(2, "b", 2)]


def test_overwrite_partitions_keeps_untouched(spark, store):
    replace_table(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), store, ["p"])
    overwrite_partitions(spark.createDataFrame([(3, "c", 2)], SCHEMA), store, ["p"])
    assert _rows(spark, store) == [(1, "a", 1), (3, "c", 2)]


def test_append_adds_rows(spark, store):
    append(spark.createDataFrame([(1, "a", 1)], SCHEMA), store, ["p"])
    append(spark.createDataFrame([(1, "a", 1)], SCHEMA), store, ["p"])
    assert _rows(spark, store) == [(1, "a", 1), (1, "a", 1)]


def test_scan_snapshot_prunes_to_one_period(spark, store):
    replace_table(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), store, ["p"])
    snap = scan_snapshot(read_store(spark, store, StructType.fromDDL(SCHEMA)), "p", 2)
    assert [tuple(r) for r in snap.collect()] == [(2, "b", 2)]
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\bp#\d+", plan) and " Filter " not in plan


def test_progress_log_lists_pending_in_order(spark, store):
    log = ProgressLog(spark, store)
    assert log.pending([1, 2, 3]) == [1, 2, 3]
    log.mark(1)
    log.mark(2)
    assert log.pending([1, 2, 3]) == [3]


def _broken(spark, schema=SCHEMA):
    """Rows that fail while they are written."""
    return spark.createDataFrame([(9, "x", 1)], schema).withColumn("v", F.raise_error(F.lit("made up for this test")).cast("string"))


@pytest.mark.parametrize(
    "write",
    [
        lambda df, store: write_partition(df, store, "p", 1, [1]),
        lambda df, store: overwrite_partitions(df, store, ["p"]),
        lambda df, store: append(df, store, ["p"]),
        lambda df, store: replace_table(df, store, ["p"]),
    ],
)
def test_a_failed_write_leaves_rows_and_periods(spark, store, write):
    data = [(1, "a", 1), (2, "b", 2)]
    replace_table(spark.createDataFrame(data, SCHEMA), store, ["p"], periods=[5])
    with pytest.raises(Exception, match="made up for this test"):
        write(_broken(spark), store)
    assert _rows(spark, store) == data
    assert ProgressLog(spark, store).done() == {"5"}


def test_rows_that_fail_their_check_replace_nothing(spark, store):
    replace_table(spark.createDataFrame([(1, "a", 1)], SCHEMA), store, ["p"])
    repeated = spark.createDataFrame([(3, "c", 1), (3, "d", 1)], SCHEMA)
    with pytest.raises(ValueError):
        write_partition(repeated, store, "p", 1, check=lambda rows: assert_primary_key(rows, ["k"], "table"))
    assert _rows(spark, store) == [(1, "a", 1)]


def test_replacing_a_partition_replaces_its_periods(spark, store):
    rows = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    write_partition(rows, store, "p", 1, [1, 2, 3])
    write_partition(rows, store, "p", 2, [9])
    write_partition(rows, store, "p", 1, [1])
    assert ProgressLog(spark, store).done() == {"1", "9"}


def test_rows_without_a_partition_value_are_kept_apart(spark, store):
    replace_table(spark.createDataFrame([(1, "a", None), (2, "b", 2), (3, "c", 3)], SCHEMA), store, ["p"])
    overwrite_partitions(spark.createDataFrame([(4, "d", None)], SCHEMA), store, ["p"])
    assert _rows(spark, store) == [(2, "b", 2), (3, "c", 3), (4, "d", None)]


def test_unique_keys_are_told_by_their_hashes(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, None, 1)], SCHEMA)
    with pytest.raises(ValueError):
        assert_primary_key(rows, ["k", "v"], "table")
    with pytest.raises(ValueError):
        assert_primary_key(rows.union(rows.where("v = 'a'")).where("v is not null"), ["k", "v"], "table")
    monkeypatch.setattr(quality, "primary_key_violations", None)
    assert_primary_key(rows.where("v is not null"), ["k", "v"], "table")


def test_few_partitions_are_written_without_sorting(spark, store, monkeypatch):
    setting, writer, found = "spark.sql.maxConcurrentOutputFileWriters", type(spark.range(0).write), []
    write, before = writer.parquet, spark.conf.get(setting)

    def noted(self, path, *args, **kwargs):
        found.append(spark.conf.get(setting))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", noted)
    data = [(i, "a", i % 3) for i in range(9)]
    for number in (3, 2):  # with 2, rows of the third partition are sorted after all
        replace_table(spark.createDataFrame(data, SCHEMA).coalesce(1), store, ["p"], open_files=number)
        assert _rows(spark, store) == data
    assert {"3", "2"} <= set(found)
    assert spark.conf.get(setting) == before
