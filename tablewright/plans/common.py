"""Settings shared by the jobs: reporting periods, site hosts and stored schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.activity import active_days
from tablewright.session import new_store
from tablewright.sources import read_table

# Reporting month of the page-hit log.
MONTH_START = dt.date(2025, 1, 1)
MONTH_END = dt.date(2025, 1, 31)

# Season range of the league tables.
FIRST_SEASON = 1996
LAST_SEASON = 2022

# Referrer substrings that mark traffic from the site's own hosts.
SITE_MARKERS = ("quillmark", "pinebyte", "lakeside-data.example")


def days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def store_for(spark: SparkSession, name: str, store: str | None) -> str:
    return store if store else new_store(spark, name)


def web_activity(spark: SparkSession, source_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Active (user, date) pairs of the page-hit log from ``start`` to ``end``."""
    return active_days(read_table(spark, source_dir, "web_events"), start, end)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
