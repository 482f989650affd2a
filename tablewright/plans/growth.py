"""Growth-accounting jobs: daily and weekly user states, counts and retention.

Stored table ``users_growth_accounting``: one row per user and date with the
first and last active dates, both states and the active dates up to the date
(oldest first); partitioned by ``date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions import SOCIAL_RULES, channel_rules, referrer_channel
from tablewright.operators import growth as ops
from tablewright.operators.forecast import return_forecast
from tablewright.plans.common import (
    MONTH_END,
    MONTH_START,
    SITE_MARKERS,
    days,
    empty,
    store_for,
    web_activity,
)
from tablewright.plans.web_traffic import CHANNEL_SQL
from tablewright.sources import (
    ProgressLog,
    read_partition,
    read_store,
    read_table,
    replace_table,
    write_partition,
)

# The last day of the month with a whole week after it.
FORECAST_DAY = dt.date(2025, 1, 24)

GROWTH_DDL = (
    "user_id bigint, first_active_date date, last_active_date date, "
    "daily_active_state string, weekly_active_state string, "
    "dates_active array<date>, date date"
)


def growth_schema() -> StructType:
    return StructType.fromDDL(GROWTH_DDL)


def growth_snapshots(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
) -> DataFrame:
    """Every day's growth snapshot, computed lazily (nothing stored)."""
    return ops.growth_backfill(web_activity(spark, source_dir, start, end), end)


def growth_accounting_backfill(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
    store: str | None = None,
) -> DataFrame:
    """Build and store every day's growth snapshot in one job, partitioned by date."""
    root = store_for(spark, "users_growth_accounting", store)
    replace_table(growth_snapshots(spark, source_dir, start, end), root, ["date"], growth_schema(), days(start, end))
    return read_store(spark, root, growth_schema())


def growth_accounting_step(
    spark: SparkSession,
    source_dir: str,
    day: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
    store: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Advance growth states to ``day`` and store partition ``date = day``.

    Yesterday's partition is read from the store when present, otherwise
    rebuilt from the log; rerunning a day replaces only its partition. With
    ``literal=True`` the weekly ladder is the as-written one.
    """
    root = store_for(spark, "users_growth_accounting", store)
    schema = growth_schema()
    log = ProgressLog(spark, root)
    active = web_activity(spark, source_dir, start, day)
    prev_day = day - dt.timedelta(days=1)
    if prev_day < start:
        prev = empty(spark, schema)
    elif prev_day.isoformat() in log.done():
        prev = read_partition(spark, root, schema, "date", prev_day)
    else:
        prev = ops.growth_snapshot(active, prev_day, literal=literal)
    write_partition(ops.growth_step(prev, active, day, literal=literal), root, "date", day, [day])
    return read_partition(spark, root, schema, "date", day)


def growth_accounting_step_literal(
    spark: SparkSession,
    source_dir: str,
    day: dt.date = MONTH_END,
    start: dt.date = MONTH_START,
    store: str | None = None,
) -> DataFrame:
    """The growth step with the as-written weekly rule (never Churned)."""
    return growth_accounting_step(spark, source_dir, day, start, store, literal=True)


def growth_accounting_daily_loop(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
    store: str | None = None,
) -> DataFrame:
    """Run the growth step for each day in order, resuming after the last complete day."""
    root = store_for(spark, "users_growth_accounting_loop", store)
    for day in ProgressLog(spark, root).pending(days(start, end)):
        growth_accounting_step(spark, source_dir, day, start, root)
    return read_store(spark, root, growth_schema())


def growth_state_counts(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
) -> DataFrame:
    """Users per date and daily state, from active dates without per-day snapshots."""
    active = web_activity(spark, source_dir, start, end)
    return ops.state_counts_from_activity(active, start, end, weekly=False)


def weekly_state_counts(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
) -> DataFrame:
    """Users per date and weekly state, from active dates without per-day snapshots."""
    active = web_activity(spark, source_dir, start, end)
    return ops.state_counts_from_activity(active, start, end, weekly=True)


def retention_curve(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
) -> DataFrame:
    """Share of users active N days after first being seen, by starting weekday.

    Computed from active dates directly; equal to the curve over the daily
    growth snapshots, without materialising a row per user and day.
    """
    return ops.retention_from_activity(web_activity(spark, source_dir, start, end), start, end)


def weekly_retention_curve(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
) -> DataFrame:
    """Share of users weekly-active N days after first being seen, by starting weekday."""
    active = web_activity(spark, source_dir, start, end)
    return ops.retention_from_activity(active, start, end, window_days=7)


def retention_by_first_channel(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
    own_hosts: Sequence[str] = SITE_MARKERS,
) -> DataFrame:
    """Share of users active N days after first being seen, by the marketing channel that first brought them."""
    events = read_table(spark, source_dir, "web_events").where(F.to_date("event_time") >= F.lit(start))
    channel = referrer_channel("referrer", channel_rules(own_hosts, SOCIAL_RULES))
    return ops.retention_by_first(events, end, channel, "first_channel")


def user_return_forecast(
    spark: SparkSession, source_dir: str, day: dt.date = FORECAST_DAY, start: dt.date = MONTH_START
) -> DataFrame:
    """How likely each user seen until ``day`` is to come back in the week after it, and whether they did."""
    return return_forecast(web_activity(spark, source_dir, start, day + dt.timedelta(days=7)), day)


def growth_accounting_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily check that active users move only through New, Resurrected and Churned."""
    return ops.accounting_identity(growth_snapshots(spark, source_dir))


# Relational statement of the snapshots: every (user, day) from the first
# active date, with the states derived from the latest active date before it.
GROWTH_SNAPSHOTS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
), firsts AS (
  SELECT user_id, MIN(d) AS f FROM active GROUP BY user_id
), grid AS (
  SELECT fi.user_id, fi.f, CAST(g.t AS DATE) AS date
  FROM firsts fi, generate_series(fi.f, DATE '2025-01-31', INTERVAL 1 DAY) AS g(t)
), facts AS (
  SELECT g.user_id, g.f, g.date,
         MAX(a.d) AS last_d,
         MAX(a.d) FILTER (WHERE a.d < g.date) AS prev_d,
         bool_or(a.d = g.date) AS is_active,
         list(a.d ORDER BY a.d) AS dates_active
  FROM grid g JOIN active a ON a.user_id = g.user_id AND a.d <= g.date
  GROUP BY g.user_id, g.f, g.date
)
SELECT user_id, f AS first_active_date, last_d AS last_active_date,
       CASE WHEN date = f THEN 'New'
            WHEN is_active AND date - prev_d = 1 THEN 'Retained'
            WHEN is_active THEN 'Resurrected'
            WHEN date - prev_d = 1 THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
       CASE WHEN date = f THEN 'New'
            WHEN is_active AND date - prev_d <= 7 THEN 'Retained'
            WHEN is_active THEN 'Resurrected'
            WHEN date - prev_d < 7 THEN 'Retained'
            WHEN date - prev_d = 7 THEN 'Churned'
            ELSE 'Stale' END AS weekly_active_state,
       dates_active, date
FROM facts
"""

GROWTH_ACCOUNTING_STEP_SQL = (
    "SELECT * FROM (" + GROWTH_SNAPSHOTS_SQL + ") s WHERE date = DATE '2025-01-31'"
)

GROWTH_ACCOUNTING_STEP_LITERAL_SQL = """
SELECT user_id, first_active_date, last_active_date, daily_active_state,
       CASE WHEN date = first_active_date THEN 'New'
            WHEN last_active_date = date AND date - prev_d > 7 THEN 'Resurrected'
            WHEN date - prev_d <= 8 THEN 'Retained'
            ELSE 'Stale' END AS weekly_active_state,
       dates_active, date
FROM (
  SELECT s.*, (SELECT MAX(x) FROM unnest(s.dates_active) AS u(x) WHERE x < s.date) AS prev_d
  FROM (""" + GROWTH_SNAPSHOTS_SQL + """) s WHERE date = DATE '2025-01-31'
) t
"""

GROWTH_STATE_COUNTS_SQL = (
    "SELECT date, daily_active_state, COUNT(*) AS n_users FROM ("
    + GROWTH_SNAPSHOTS_SQL
    + ") s GROUP BY date, daily_active_state"
)

WEEKLY_STATE_COUNTS_SQL = (
    "SELECT date, weekly_active_state, COUNT(*) AS n_users FROM ("
    + GROWTH_SNAPSHOTS_SQL
    + ") s GROUP BY date, weekly_active_state"
)

RETENTION_CURVE_SQL = (
    "SELECT CAST(dayofweek(first_active_date) AS INTEGER) AS dow, "
    "CAST(date - first_active_date AS INTEGER) AS days_since_first_active, "
    "COUNT(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) "
    "AS number_active, COUNT(*) AS n_users, "
    "COUNT(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) "
    "/ COUNT(*) AS pct_active FROM ("
    + GROWTH_SNAPSHOTS_SQL
    + ") s GROUP BY 1, 2"
)

WEEKLY_RETENTION_CURVE_SQL = (
    "SELECT CAST(dayofweek(first_active_date) AS INTEGER) AS dow, "
    "CAST(date - first_active_date AS INTEGER) AS days_since_first_active, "
    "COUNT(*) FILTER (WHERE weekly_active_state IN ('New', 'Retained', 'Resurrected')) "
    "AS number_active, COUNT(*) AS n_users, "
    "COUNT(*) FILTER (WHERE weekly_active_state IN ('New', 'Retained', 'Resurrected')) "
    "/ COUNT(*) AS pct_active FROM ("
    + GROWTH_SNAPSHOTS_SQL
    + ") s GROUP BY 1, 2"
)

GROWTH_ACCOUNTING_IDENTITY_SQL = (
    "WITH d AS (SELECT date, "
    "COUNT(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) AS active, "
    "COUNT(*) FILTER (WHERE daily_active_state = 'New') AS new, "
    "COUNT(*) FILTER (WHERE daily_active_state = 'Resurrected') AS resurrected, "
    "COUNT(*) FILTER (WHERE daily_active_state = 'Churned') AS churned FROM ("
    + GROWTH_SNAPSHOTS_SQL
    + ") s GROUP BY date) "
    "SELECT d.date, d.active, COALESCE(p.active, 0) AS active_before, d.new, d.resurrected, "
    "d.churned, d.active - (COALESCE(p.active, 0) + d.new + d.resurrected - d.churned) AS gap "
    "FROM d LEFT JOIN d p ON p.date + 1 = d.date"
)

RETENTION_BY_FIRST_CHANNEL_SQL = f"""
WITH hits AS (
  SELECT user_id, event_time, {CHANNEL_SQL} AS channel FROM web_events
  WHERE user_id IS NOT NULL AND event_time >= DATE '2025-01-01'
),
firsts AS (
  SELECT user_id, MIN(channel) AS first_channel FROM hits
  WHERE (user_id, event_time) IN (SELECT (user_id, MIN(event_time)) FROM hits GROUP BY user_id) GROUP BY user_id
)
SELECT first_channel, CAST(date - first_active_date AS INTEGER) AS days_since_first_active,
       COUNT(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) AS number_active, COUNT(*) AS n_users,
       COUNT(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) / COUNT(*) AS pct_active
FROM ({GROWTH_SNAPSHOTS_SQL}) s JOIN firsts USING (user_id) GROUP BY 1, 2
"""
