"""Table readers and sinks."""

from tablewright.sources.sinks import (
    ProgressLog,
    append,
    merge_rows,
    overwrite_partitions,
    read_partition,
    read_store,
    replace_table,
    upsert,
    write_partition,
)
from tablewright.sources.tables import read_table, scan_snapshot

__all__ = [
    "ProgressLog",
    "append",
    "merge_rows",
    "overwrite_partitions",
    "read_partition",
    "read_store",
    "read_table",
    "replace_table",
    "scan_snapshot",
    "upsert",
    "write_partition",
]
