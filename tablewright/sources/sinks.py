"""Stored tables that a failed write leaves as they were.

A table is a folder. Every write puts its rows into a new sub-folder, a version, and then records
in the table's log which partitions that version now holds and which periods are thereby done. Readers
follow the log, so they see a write in full or not at all, and a job that stops anywhere
finds the state of its last complete write. The record is one small file, so there is no moment in
which rows and log disagree.

- ``write_partition`` replaces exactly one partition, also by nothing.
- ``overwrite_partitions`` replaces the partitions present in the data and leaves the others alone.
- ``append`` adds rows, ``replace_table`` replaces all, and ``upsert`` merges rows by key into the
  partitions they touch.

Versions that no partition refers to any longer are removed if this process wrote them; older
ones stay. A table is assumed to have one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

Check = Callable[[DataFrame], None]

_LOG = "number long, version string, whole boolean, added boolean, partitions array<string>, periods array<string>"
_VERSION = "version"
#: Versions that this process wrote, by table.
_written: dict[str, set[str]] = {}


def _text(value) -> str | None:
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()
    return None if value is None else str(value)


def _partition(values: dict) -> str:
    return json.dumps({name: _text(value) for name, value in values.items()}, sort_keys=True)


class TableLog:
    """What a table's log says: the versions that hold each partition, and the periods that are done.

    Periods are recorded with the partitions they were written to: replacing a partition also replaces its periods.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.path = spark, root.rstrip("/"), f"{root.rstrip('/')}/_log"
        self.entries = 0
        self.versions: dict[str, list[str]] = {}
        self.sizes: dict[str, int] = {}
        self.periods: dict[str, set[str]] = {}
        try:
            rows = spark.read.schema(_LOG).parquet(self.path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        for row in sorted(rows, key=lambda r: r["number"]):
            self._apply(row)

    def _apply(self, row) -> None:
        self.entries = row["number"]
        if row["whole"]:
            self.versions, self.periods = {}, {}
        self.sizes[row["version"]] = len(row["partitions"])
        for partition in row["partitions"]:
            if not row["added"]:
                self.versions[partition], self.periods[partition] = [], set()
            self.versions.setdefault(partition, []).append(row["version"])
        for partition in row["partitions"] or [""]:
            self.periods.setdefault(partition, set()).update(row["periods"])

    def done(self) -> set[str]:
        return set().union(*self.periods.values())

    def record(self, version: str | None, partitions: Iterable[str], periods: Iterable, whole: bool = False, added: bool = False) -> None:
        row = {
            "number": self.entries + 1, "version": version, "whole": whole, "added": added,
            "partitions": list(partitions), "periods": [_text(p) for p in periods],
        }
        self.spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(self.path)
        self._apply(row)


def _rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All versions of a table, with the version as a partition column."""
    fields = [*schema.fields, StructField(_VERSION, StringType())]
    return spark.read.schema(StructType(fields)).parquet(root)


@contextmanager
def _open_files(spark: SparkSession, number: int) -> Iterator[None]:
    """Writes inside keep files of up to ``number`` partitions open in each task, and only sort rows by partition if there are more."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _commit(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    values: dict | None = None,
    periods: Iterable = (),
    check: Check | None = None,
    whole: bool = False,
    added: bool = False,
    open_files: int = 0,
) -> None:
    """Write ``df`` as a new version, check it, then record it."""
    spark, root, version = df.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    path, schema = f"{root}/{_VERSION}={version}", df.schema
    if values is not None:
        folder = "/".join([path, *[f"{name}={_text(value)}" for name, value in values.items()]])
        df.drop(*values).write.parquet(folder)
        partitions = [_partition(values)]
    elif partition_by:
        with _open_files(spark, open_files):
            df.write.partitionBy(*partition_by).parquet(path)
        found = spark.read.schema(schema).parquet(path).select(*partition_by).distinct().collect()
        partitions = [_partition(row.asDict()) for row in found]
    else:
        df.write.parquet(path)
        partitions = [_partition({})]
    if check is not None:
        check(_rows(spark, root, schema).where(F.col(_VERSION) == version).drop(_VERSION))
    log = TableLog(spark, root)
    log.record(version, partitions, periods, whole, added)
    made = _written.setdefault(root, set())
    made.add(version)
    for old in made - {v for live in log.versions.values() for v in live}:
        _remove(spark, f"{root}/{_VERSION}={old}")
        made.discard(old)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_partition(
    df: DataFrame, root: str, column: str | dict, value=None, periods: Iterable = (), check: Check | None = None
) -> None:
    """Replace one partition of the table at ``root`` with ``df``, and the periods recorded for it.

    The partition is ``column=value``, or nested folders for a dict of
    partition columns and values. ``df`` may still carry the partition
    columns; they are dropped because the folder names hold them. ``check`` gets the written rows and
    raises if they must not replace the old ones.
    """
    values = column if isinstance(column, dict) else {column: value}
    missing = {name: F.lit(val) for name, val in values.items() if name not in df.columns}
    _commit(df.withColumns(missing) if missing else df, root, (), values, periods, check)


def read_store(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current rows of a stored table (partition columns included); none if nothing was stored."""
    log = TableLog(spark, root)
    held: dict[str, list[str]] = {}
    for partition, versions in log.versions.items():
        for version in versions:
            held.setdefault(version, []).append(partition)
    if not held:
        return spark.createDataFrame([], schema)
    current = F.lit(False)
    for version, partitions in held.items():
        inside = F.lit(len(partitions) == log.sizes[version])
        for partition in partitions if len(partitions) < log.sizes[version] else ():
            here = F.lit(True)
            for name, value in json.loads(partition).items():
                here = here & F.col(name).cast("string").eqNullSafe(F.lit(value))
            inside = inside | here
        current = current | ((F.col(_VERSION) == version) & inside)
    return _rows(spark, root, schema).where(current).select(*schema.fieldNames())


def read_partition(
    spark: SparkSession, root: str, schema: StructType, column: str, value
) -> DataFrame:
    """Read one partition of a stored table; a pruned scan of that folder only."""
    return read_store(spark, root, schema).where(F.col(column) == F.lit(value))


def overwrite_partitions(df: DataFrame, root: str, partition_by: Sequence[str], periods: Iterable = (), check: Check | None = None) -> None:
    """Replace the partitions present in ``df`` and keep all others."""
    _commit(df, root, partition_by, periods=periods, check=check)


def append(df: DataFrame, root: str, partition_by: Sequence[str] = (), periods: Iterable = (), check: Check | None = None) -> None:
    """Add rows to a table."""
    _commit(df, root, partition_by, periods=periods, check=check, added=True)


def replace_table(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    schema: StructType | None = None,
    periods: Iterable = (),
    check: Check | None = None,
    open_files: int = 0,
) -> None:
    """Rebuild a whole table, optionally forcing its declared schema first.

    A task sorts its rows by partition before it writes them. With few partitions, ``open_files`` of their number spares that.
    """
    content = df.to(schema) if schema is not None else df
    _commit(content, root, partition_by, periods=periods, check=check, whole=True, open_files=open_files)


def merge_rows(updates: DataFrame, current: DataFrame, key: Sequence[str], schema: StructType) -> DataFrame:
    """``current`` with rows of new keys added and rows of existing keys replaced; one full outer join on the key."""
    value_cols = [f.name for f in schema.fields if f.name not in key]
    marked = updates.select(*key, *value_cols, F.lit(True).alias("_updated"))
    merged = current.select(*key, *value_cols).alias("c").join(
        marked.alias("u"), list(key), "full_outer"
    )
    chosen = [
        F.when(F.col("u._updated"), F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
        for c in value_cols
    ]
    return merged.select(*key, *chosen).to(schema)


def upsert(
    updates: DataFrame,
    root: str,
    key: Sequence[str],
    partition_by: Sequence[str],
    schema: StructType,
    current: DataFrame,
    periods: Iterable = (),
) -> None:
    """Merge ``updates`` into the partitions they touch.

    ``current`` holds the rows of these partitions (read from the table by the caller, who knows which
    ones an update touches); other partitions are never read or rewritten.
    """
    overwrite_partitions(merge_rows(updates, current, key, schema), root, partition_by, periods)


class ProgressLog:
    """Completed periods of a resumable loop, as the table's log has them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def done(self) -> set[str]:
        return TableLog(self.spark, self.root).done()

    def mark(self, *periods) -> None:
        """Record periods that wrote no rows."""
        TableLog(self.spark, self.root).record(None, [], periods)

    def pending(self, periods: Iterable) -> list:
        finished = self.done()
        return [p for p in periods if _text(p) not in finished]
