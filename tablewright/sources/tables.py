"""Readers for the source tables.

Every table is a Parquet dataset ``<folder>/<name>.parquet``. Readers stay lazy
so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_snapshot(df: DataFrame, period_col: str, period) -> DataFrame:
    """One period of a snapshot table; a filter on a partition column prunes files."""
    value: Column = F.lit(period)
    return df.where(F.col(period_col) == value)
