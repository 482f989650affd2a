"""The nightly refresh of the activity tables and the report made from them.

Stored tables, below one folder: ``users_cumulated``, ``users_growth_accounting`` and ``array_metrics`` as their own
jobs keep them, and ``report``, one row per day, partitioned by ``date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.activity import active_user_counts
from tablewright.plans.common import MONTH_END, MONTH_START, days, store_for
from tablewright.plans.growth import GROWTH_STATE_COUNTS_SQL, growth_accounting_backfill, growth_accounting_step, growth_schema
from tablewright.plans.site_metrics import site_hits_array_backfill, site_hits_array_step
from tablewright.plans.web_activity import ACTIVE_USER_COUNTS_SQL, users_cumulated_backfill, users_cumulated_step
from tablewright.sources import ProgressLog, overwrite_partitions, read_store

STATES = ("New", "Retained", "Resurrected", "Churned", "Stale")
REPORT_DDL = (
    "date date, hits bigint, daily_active bigint, weekly_active bigint, monthly_active bigint, "
    + ", ".join(f"{state.lower()}_users bigint" for state in STATES)
)


def activity_report(
    lists: DataFrame, states: DataFrame, arrays: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Hits, active users and users in each growth state for every day from ``start`` to ``end``.

    ``lists`` has the users' active dates as of ``end``, ``states`` the growth states of each day and
    ``arrays`` the month's daily hits.
    """
    active = active_user_counts(lists.select("user_id", F.explode("dates_active").alias("active_date")), start, end)
    counted = states.groupBy("date").agg(
        *[F.count_if(F.col("daily_active_state") == state).alias(f"{state.lower()}_users") for state in STATES]
    )
    by_day = arrays.select("month_start", F.posexplode("metric_array").alias("pos", "value"))
    hits = by_day.groupBy(F.date_add("month_start", F.col("pos")).alias("date")).agg(F.sum("value").alias("hits"))
    rows = active.join(counted, "date", "left").join(hits, "date", "left")
    return rows.na.fill(0).to(StructType.fromDDL(REPORT_DDL))


def activity_tables_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    day: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
    store: str | None = None,
) -> DataFrame:
    """Advance the stored date lists, growth states and site hits to ``day``, and then the daily report.

    Each table's log says how far it is. A table that lacks the day before is built through that day first, so the
    first run needs no preparation, and a run that stopped between two tables goes on with the next. ``day`` lies in the
    month of ``start``.
    """
    root = store_for(spark, "activity_tables", store)
    before = day - dt.timedelta(days=1)
    names = ("users_cumulated", "users_growth_accounting", "array_metrics", "report")
    lists, states, arrays, report = (f"{root}/{name}" for name in names)
    if before >= start:
        if before.isoformat() not in ProgressLog(spark, lists).done():
            users_cumulated_backfill(spark, source_dir, start, before, lists)
        if before.isoformat() not in ProgressLog(spark, states).done():
            growth_accounting_backfill(spark, source_dir, start, before, states)
        if not ProgressLog(spark, arrays).done():
            site_hits_array_backfill(spark, source_dir, start, before.day, arrays)
    dates = users_cumulated_step(spark, source_dir, day, start, lists)
    growth_accounting_step(spark, source_dir, day, start, states)
    hits = site_hits_array_step(spark, source_dir, day.day, start, arrays)
    missing = [d for d in ProgressLog(spark, report).pending(days(start, before)) if d < day] + [day]
    new = activity_report(dates, read_store(spark, states, growth_schema()).where(F.col("date").isin(missing)), hits, start, day)
    new = new.where(F.col("date").isin(missing))
    overwrite_partitions(new, report, ["date"], periods=missing)
    return read_store(spark, report, StructType.fromDDL(REPORT_DDL)).where(F.col("date") <= F.lit(day))


ACTIVITY_REPORT_SQL = f"""
SELECT a.date, (SELECT COUNT(*) FROM web_events w
                WHERE w.user_id IS NOT NULL AND CAST(w.event_time AS DATE) = a.date) AS hits,
       a.daily_active, a.weekly_active, a.monthly_active,
       {", ".join(f"COALESCE(SUM(s.n_users) FILTER (WHERE s.daily_active_state = '{state}'), 0) AS {state.lower()}_users" for state in STATES)}
FROM ({ACTIVE_USER_COUNTS_SQL}) a LEFT JOIN ({GROWTH_STATE_COUNTS_SQL}) s ON s.date = a.date
GROUP BY ALL
"""
