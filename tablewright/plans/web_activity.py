"""Jobs over signed-in users' activity: date lists, masks, flags and counts.

Tables stored here live in a store folder under the session's checkpoint
root unless the caller names one:

- ``users_cumulated``: one row per user and date with that user's active
  dates up to the date, newest first; partitioned by ``date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators import activity as ops
from tablewright.plans.common import (
    MONTH_END,
    MONTH_START,
    days,
    empty,
    store_for,
    web_activity,
)
from tablewright.sources import (
    ProgressLog,
    read_partition,
    read_store,
    read_table,
    replace_table,
    write_partition,
)

USERS_CUMULATED_DDL = "user_id bigint, dates_active array<date>, date date"


def users_cumulated_schema() -> StructType:
    return StructType.fromDDL(USERS_CUMULATED_DDL)


def users_cumulated_backfill(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
    store: str | None = None,
) -> DataFrame:
    """Every day's active-date lists for the period in one job, stored by date."""
    root = store_for(spark, "users_cumulated", store)
    snapshots = ops.datelist_backfill(web_activity(spark, source_dir, start, end), end)
    replace_table(snapshots, root, ["date"], users_cumulated_schema(), days(start, end))
    return read_store(spark, root, users_cumulated_schema())


def users_cumulated_step(
    spark: SparkSession,
    source_dir: str,
    day: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
    store: str | None = None,
) -> DataFrame:
    """Advance the active-date lists to ``day`` and store partition ``date = day``.

    The previous day's partition is read from the store when it holds one;
    otherwise it is rebuilt from the log. Rerunning a day replaces only its
    partition.
    """
    root = store_for(spark, "users_cumulated", store)
    schema = users_cumulated_schema()
    log = ProgressLog(spark, root)
    active = web_activity(spark, source_dir, start, day)
    prev_day = day - dt.timedelta(days=1)
    if prev_day < start:
        prev = empty(spark, schema)
    elif prev_day.isoformat() in log.done():
        prev = read_partition(spark, root, schema, "date", prev_day)
    else:
        prev = ops.datelist_snapshot(active, prev_day)
    write_partition(ops.datelist_step(prev, active, day), root, "date", day, [day])
    return read_partition(spark, root, schema, "date", day)


def users_cumulated_daily_loop(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
    store: str | None = None,
) -> DataFrame:
    """Run the daily step for each day in order, resuming after the last complete day."""
    root = store_for(spark, "users_cumulated_loop", store)
    for day in ProgressLog(spark, root).pending(days(start, end)):
        users_cumulated_step(spark, source_dir, day, start, root)
    return read_store(spark, root, users_cumulated_schema())


def activity_snapshot(
    spark: SparkSession, source_dir: str, as_of: dt.date, start: dt.date
) -> DataFrame:
    return ops.datelist_snapshot(web_activity(spark, source_dir, start, as_of), as_of)


def activity_bitmask(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
) -> DataFrame:
    """32-bit activity mask per user as of ``as_of``, most recent day leftmost."""
    return ops.activity_bitmask(activity_snapshot(spark, source_dir, as_of, start), as_of, start)


def activity_bitmask_literal(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
) -> DataFrame:
    """The as-written mask: reversed containment test and weights ``2^(32 - age)``."""
    snapshot = activity_snapshot(spark, source_dir, as_of, start)
    return ops.activity_bitmask_literal(snapshot, as_of, start)


def activity_flags(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
) -> DataFrame:
    """Monthly and weekly active flags from the activity mask."""
    return ops.activity_flags(activity_bitmask(spark, source_dir, as_of, start))


def activity_flags_literal(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
) -> DataFrame:
    """Monthly and weekly flags from the as-written mask."""
    return ops.activity_flags(activity_bitmask_literal(spark, source_dir, as_of, start))


def active_user_counts_by_day(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
) -> DataFrame:
    """Daily, weekly and monthly active users for each day of the period."""
    return ops.active_user_counts(web_activity(spark, source_dir, start, end), start, end)


def daily_distinct_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct signed-in users per calendar day of the whole log."""
    return ops.approx_daily_users(read_table(spark, source_dir, "web_events"))


USERS_CUMULATED_SNAPSHOT_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
), firsts AS (
  SELECT user_id, MIN(d) AS first_d FROM active GROUP BY user_id
), grid AS (
  SELECT f.user_id, CAST(g.t AS DATE) AS date
  FROM firsts f, generate_series(f.first_d, DATE '2025-01-31', INTERVAL 1 DAY) AS g(t)
)
SELECT g.user_id, list(a.d ORDER BY a.d DESC) AS dates_active, g.date
FROM grid g JOIN active a ON a.user_id = g.user_id AND a.d <= g.date
GROUP BY g.user_id, g.date
"""

ACTIVITY_BITMASK_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
)
SELECT user_id,
       CAST(SUM(CASE WHEN DATE '2025-01-31' - d <= 31
                     THEN CAST(1 AS BIGINT) << (31 - (DATE '2025-01-31' - d)) ELSE 0 END)
            AS BIGINT) AS mask,
       lpad(bin(CAST(SUM(CASE WHEN DATE '2025-01-31' - d <= 31
                     THEN CAST(1 AS BIGINT) << (31 - (DATE '2025-01-31' - d)) ELSE 0 END)
            AS BIGINT)), 32, '0') AS bits
FROM active GROUP BY user_id
"""

ACTIVITY_FLAGS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
)
SELECT user_id,
       COUNT(*) > 0 AS dim_is_monthly_active,
       COUNT(*) FILTER (WHERE DATE '2025-01-31' - d <= 6) > 0 AS dim_is_weekly_active,
       CAST(COUNT(*) AS INTEGER) AS n_active_days
FROM active GROUP BY user_id
"""

ACTIVITY_FLAGS_LITERAL_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
), single AS (
  SELECT user_id, MIN(d) AS d, COUNT(*) AS n FROM active GROUP BY user_id
)
SELECT user_id,
       (n = 1 AND DATE '2025-01-31' - d BETWEEN 1 AND 32) AS dim_is_monthly_active,
       (n = 1 AND DATE '2025-01-31' - d BETWEEN 1 AND 7) AS dim_is_weekly_active,
       CAST(CASE WHEN n = 1 AND DATE '2025-01-31' - d BETWEEN 1 AND 32 THEN 1 ELSE 0 END
            AS INTEGER) AS n_active_days
FROM single
"""

ACTIVE_USER_COUNTS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
), cal AS (
  SELECT CAST(t AS DATE) AS date
  FROM generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS g(t)
)
SELECT c.date,
       COUNT(DISTINCT a.user_id) FILTER (WHERE a.d = c.date) AS daily_active,
       COUNT(DISTINCT a.user_id) FILTER (WHERE a.d BETWEEN c.date - 6 AND c.date) AS weekly_active,
       COUNT(DISTINCT a.user_id) FILTER (WHERE a.d BETWEEN c.date - 31 AND c.date) AS monthly_active
FROM cal c LEFT JOIN active a ON a.d BETWEEN c.date - 31 AND c.date
GROUP BY c.date
"""

DAILY_DISTINCT_USERS_SQL = """
SELECT CAST(event_time AS DATE) AS date, COUNT(DISTINCT user_id) AS approx_users
FROM web_events GROUP BY 1
"""

USERS_CUMULATED_STEP_SQL = (
    "SELECT * FROM (" + USERS_CUMULATED_SNAPSHOT_SQL + ") s WHERE date = DATE '2025-01-31'"
)

ACTIVITY_BITMASK_LITERAL_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
), single AS (
  SELECT user_id, MIN(d) AS d, COUNT(*) AS n FROM active GROUP BY user_id
)
SELECT user_id,
       CASE WHEN n = 1 AND DATE '2025-01-31' - d BETWEEN 1 AND 32
            THEN CAST(1 AS BIGINT) << (32 - (DATE '2025-01-31' - d)) ELSE 0 END AS mask,
       lpad(bin(CASE WHEN n = 1 AND DATE '2025-01-31' - d BETWEEN 1 AND 32
            THEN CAST(1 AS BIGINT) << (32 - (DATE '2025-01-31' - d)) ELSE 0 END), 32, '0') AS bits
FROM single
"""
