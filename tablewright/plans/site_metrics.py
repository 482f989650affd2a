"""Monthly site-hits arrays: backfill, daily upsert, totals.

Stored table ``array_metrics``: one row per user, month and metric with the
array of daily values; partitioned by ``month_start`` and ``metric_name``. ``user_metrics`` has the same
columns for all months and several metrics, partitioned by ``month_start``.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators import metrics as ops
from tablewright.plans.common import MONTH_START, empty, store_for
from tablewright.sources import (
    ProgressLog,
    merge_rows,
    read_store,
    read_table,
    replace_table,
    write_partition,
)

METRIC_NAME = "site_hits"
VISITED_PAGES = (("signup_visits", "/signup"), ("contact_visits", "/contact"), ("login_visits", "/login"))
METRICS_DDL = "user_id bigint, month_start date, metric_name string, metric_array array<double>"
METRICS_KEY = ("user_id", "month_start", "metric_name")
METRICS_PARTITIONS = ("month_start", "metric_name")


def metrics_schema() -> StructType:
    return StructType.fromDDL(METRICS_DDL)


def _month_rows(spark: SparkSession, root: str, month: dt.date, metric: str) -> DataFrame:
    return read_store(spark, root, metrics_schema()).where(
        (F.col("month_start") == F.lit(month)) & (F.col("metric_name") == F.lit(metric))
    )


def day_of_month(month: dt.date, day: int | None) -> int:
    """``day`` of the month, by default its last; a day that the month lacks is refused."""
    last = calendar.monthrange(month.year, month.month)[1]
    if day is not None and not 1 <= day <= last:
        raise ValueError(f"{month:%B %Y} has no day {day}")
    return day or last


def site_hits_arrays(
    spark: SparkSession, source_dir: str, month: dt.date = MONTH_START, through_day: int | None = None
) -> DataFrame:
    """Each user's daily hit counts for days 1..``through_day``, computed lazily."""
    events = read_table(spark, source_dir, "web_events")
    return ops.array_metric_backfill(events, month, day_of_month(month, through_day), METRIC_NAME)


def site_hits_array_backfill(
    spark: SparkSession,
    source_dir: str,
    month: dt.date = MONTH_START,
    through_day: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Build the month's arrays in one pass and replace the month's rows of the table."""
    root = store_for(spark, "array_metrics", store)
    arrays = site_hits_arrays(spark, source_dir, month, through_day)
    done = _periods(month, range(1, day_of_month(month, through_day) + 1))
    write_partition(arrays, root, {"month_start": month, "metric_name": METRIC_NAME}, periods=done)
    return _month_rows(spark, root, month, METRIC_NAME)


def _periods(month: dt.date, days: Iterable[int]) -> list[str]:
    """How the progress log names days: a table holds many months and metrics."""
    return [f"{METRIC_NAME}/{month.isoformat()}/{day}" for day in days]


def site_hits_array_step(
    spark: SparkSession,
    source_dir: str,
    day: int | None = None,
    month: dt.date = MONTH_START,
    store: str | None = None,
) -> DataFrame:
    """Upsert day ``day``'s hit counts into the month's arrays; the month's last day by default.

    Stored rows are always merged into. When days before ``day`` are missing in the store, the month is counted again
    through the latest day that the store or the call covers, so no stored day is lost.
    """
    root = store_for(spark, "array_metrics", store)
    log = ProgressLog(spark, root)
    events = read_table(spark, source_dir, "web_events")
    day, done = day_of_month(month, day), log.done()
    known = [d for d in range(1, day_of_month(month, None) + 1) if _periods(month, [d])[0] in done]
    stored = _month_rows(spark, root, month, METRIC_NAME) if known else empty(spark, metrics_schema())
    if set(range(1, day)) <= set(known):
        merged = ops.array_metric_step(stored, events, month, day, METRIC_NAME).to(metrics_schema())  # holds all stored users
    else:
        updates = ops.array_metric_backfill(events, month, max(day, *known, 1), METRIC_NAME)
        merged = merge_rows(updates, stored, METRICS_KEY, metrics_schema())
    partition = {"month_start": month, "metric_name": METRIC_NAME}
    write_partition(merged, root, partition, periods=_periods(month, range(1, max(day, *known, 1) + 1)))
    return _month_rows(spark, root, month, METRIC_NAME)


def site_hits_daily_loop(
    spark: SparkSession,
    source_dir: str,
    month: dt.date = MONTH_START,
    through_day: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Upsert each day in order into one stored table, resuming after a stop."""
    root = store_for(spark, "array_metrics_loop", store)
    days = range(1, day_of_month(month, through_day) + 1)
    pending = set(ProgressLog(spark, root).pending(_periods(month, days)))
    for day in days:
        if _periods(month, [day])[0] in pending:
            site_hits_array_step(spark, source_dir, day, month, root)
    return _month_rows(spark, root, month, METRIC_NAME)


def site_hits_array_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element-wise total of all users' arrays per metric and month."""
    return ops.array_metric_sum(site_hits_arrays(spark, source_dir), width=31)


def site_hits_array_sum_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The as-written total over the first three positions only."""
    return ops.array_metric_sum(site_hits_arrays(spark, source_dir), width=3)


def site_hits_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per metric and calendar day with the day's total hits."""
    return ops.array_metric_daily(site_hits_array_sum(spark, source_dir))


def user_metrics_all_months(
    spark: SparkSession, source_dir: str, months: Iterable[dt.date] | None = None, store: str | None = None
) -> DataFrame:
    """Build the metrics table for every month of the log, or reload only ``months`` (their first days).

    The table holds all hits and the visits to the pages that the dashboard counts.
    """
    root = store_for(spark, "user_metrics", store)
    events = read_table(spark, source_dir, "web_events")
    if months is None:
        replace_table(ops.monthly_metrics(events, VISITED_PAGES), root, ["month_start"], metrics_schema())
    for month in months or ():
        inside = events.where(F.trunc("event_time", "month") == F.lit(month))
        write_partition(ops.monthly_metrics(inside, VISITED_PAGES).to(metrics_schema()), root, "month_start", month)
    return read_store(spark, root, metrics_schema())


SITE_HITS_COUNTS_SQL = """
WITH hits AS (
  SELECT user_id, CAST(CAST(event_time AS DATE) - DATE '2025-01-01' + 1 AS INTEGER) AS pos
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
), grid AS (
  SELECT u.user_id, CAST(p.pos AS INTEGER) AS pos
  FROM (SELECT DISTINCT user_id FROM hits) u, range(1, 32) AS p(pos)
)
SELECT g.user_id, g.pos, COUNT(h.user_id) AS c
FROM grid g LEFT JOIN hits h ON h.user_id = g.user_id AND h.pos = g.pos
GROUP BY g.user_id, g.pos
"""

SITE_HITS_ARRAY_SQL = (
    "SELECT user_id, DATE '2025-01-01' AS month_start, 'site_hits' AS metric_name, "
    "list(CAST(c AS DOUBLE) ORDER BY pos) AS metric_array FROM ("
    + SITE_HITS_COUNTS_SQL
    + ") t GROUP BY user_id"
)

SITE_HITS_ARRAY_SUM_SQL = (
    "SELECT 'site_hits' AS metric_name, DATE '2025-01-01' AS month_start, "
    "list(s ORDER BY pos) AS summed_array FROM ("
    "SELECT pos, CAST(SUM(c) AS DOUBLE) AS s FROM ("
    + SITE_HITS_COUNTS_SQL
    + ") t GROUP BY pos) u"
)

SITE_HITS_ARRAY_SUM_LITERAL_SQL = (
    "SELECT 'site_hits' AS metric_name, DATE '2025-01-01' AS month_start, "
    "list(s ORDER BY pos) AS summed_array FROM ("
    "SELECT pos, CAST(SUM(c) AS DOUBLE) AS s FROM ("
    + SITE_HITS_COUNTS_SQL
    + ") t WHERE pos <= 3 GROUP BY pos) u"
)

SITE_HITS_DAILY_TOTALS_SQL = """
SELECT 'site_hits' AS metric_name, CAST(c.t AS DATE) AS date,
       CAST(COUNT(w.user_id) AS DOUBLE) AS value
FROM generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS c(t)
LEFT JOIN web_events w
  ON CAST(w.event_time AS DATE) = CAST(c.t AS DATE) AND w.user_id IS NOT NULL
GROUP BY 1, 2
"""

USER_METRICS_ALL_MONTHS_SQL = """
WITH visits AS (
  SELECT user_id, CAST(event_time AS DATE) AS d, m.metric_name
  FROM web_events, (VALUES ('site_hits', NULL), ('signup_visits', '/signup'),
                           ('contact_visits', '/contact'), ('login_visits', '/login')) AS m(metric_name, page)
  WHERE user_id IS NOT NULL AND (m.page IS NULL OR url = m.page)
),
months AS (SELECT DISTINCT user_id, metric_name, date_trunc('month', d) AS m FROM visits),
counted AS (
  SELECT g.user_id, g.metric_name, g.m, c.t AS day, COUNT(v.d) AS n
  FROM months g CROSS JOIN LATERAL (SELECT unnest(range(g.m, g.m + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS t) c
  LEFT JOIN visits v ON v.user_id = g.user_id AND v.metric_name = g.metric_name AND v.d = c.t
  GROUP BY ALL
)
SELECT user_id, CAST(m AS DATE) AS month_start, metric_name, list(CAST(n AS DOUBLE) ORDER BY day) AS metric_array
FROM counted GROUP BY user_id, m, metric_name
"""
