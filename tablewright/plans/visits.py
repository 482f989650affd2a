"""Jobs on users' visits: sessions and the way from a first visit to signing up.

Stored table ``user_sessions``: one row per user and session, partitioned by the day the session started.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import SOCIAL_RULES, channel_rules
from tablewright.operators import sessions as ops
from tablewright.operators.quality import assert_primary_key
from tablewright.plans.common import MONTH_START, SITE_MARKERS, store_for
from tablewright.plans.web_traffic import CHANNEL_SQL
from tablewright.sources import read_store, read_table, replace_table


def user_sessions_build(
    spark: SparkSession,
    source_dir: str,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    store: str | None = None,
    own_hosts: Sequence[str] = SITE_MARKERS,
) -> DataFrame:
    """Cut every user's page hits into sessions at pauses longer than ``gap`` and store them."""
    root = store_for(spark, "user_sessions", store)
    events = read_table(spark, source_dir, "web_events")
    sessions = ops.user_sessions(events, channel_rules(own_hosts, SOCIAL_RULES), gap)
    dated = sessions.withColumn("start_date", F.to_date("session_start"))
    key = ("user_id", "session_start")
    replace_table(dated, root, ["start_date"], check=lambda rows: assert_primary_key(rows, key, "user_sessions"))
    return read_store(spark, root, dated.schema).drop("start_date")


def signup_conversion_by_first_channel(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = MONTH_START,
    own_hosts: Sequence[str] = SITE_MARKERS,
) -> DataFrame:
    """How many users signed up, and how soon, by the day and channel of their first visit from ``start`` on."""
    events = read_table(spark, source_dir, "web_events")
    events = events.where(F.col("event_time") >= F.lit(start).cast("timestamp_ntz"))
    return ops.first_visit_conversion(events, channel_rules(own_hosts, SOCIAL_RULES))


def page_flow_by_session(
    spark: SparkSession, source_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Which page follows which within sessions, and where sessions start and end."""
    return ops.page_flow(read_table(spark, source_dir, "web_events"), gap)


def logged_out_hits_attribution(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Store the page log with the user each hit is assigned to, and count every user's own and assigned hits."""
    root = store_for(spark, "attributed_page_hits", store)
    hits = ops.attributed_hits(read_table(spark, source_dir, "web_events")).withColumn("event_date", F.to_date("event_time"))
    replace_table(hits, root, ["event_date"])
    return read_store(spark, root, hits.schema).groupBy(F.col("assigned_user_id").alias("user_id")).agg(
        F.count(F.col("user_id")).alias("n_own_hits"),
        F.count_if(F.col("user_id").isNull()).alias("n_assigned_hits"),
        F.min("event_time").alias("first_seen"),
    )


USER_SESSIONS_SQL = f"""
WITH hits AS (
  SELECT user_id, event_time, url, {CHANNEL_SQL} AS channel,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                   <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM web_events WHERE user_id IS NOT NULL
),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM hits),
bounded AS (
  SELECT *, MIN(event_time) OVER s AS session_start, MAX(event_time) OVER s AS session_end
  FROM numbered WINDOW s AS (PARTITION BY user_id, session)
)
SELECT user_id, session_start, session_end, COUNT(*) AS n_hits, COUNT(DISTINCT url) AS n_pages,
       MIN(url) FILTER (WHERE event_time = session_start) AS entry_url,
       MIN(url) FILTER (WHERE event_time = session_end) AS exit_url,
       MIN(channel) FILTER (WHERE event_time = session_start) AS channel
FROM bounded GROUP BY user_id, session_start, session_end
"""

SIGNUP_CONVERSION_SQL = f"""
WITH hits AS (
  SELECT user_id, event_time, url, {CHANNEL_SQL} AS channel,
         MIN(event_time) OVER (PARTITION BY user_id) AS first
  FROM web_events WHERE user_id IS NOT NULL AND event_time >= DATE '2025-01-01'
),
users AS (
  SELECT user_id, first, MIN(channel) FILTER (WHERE event_time = first) AS first_channel,
         MIN(event_time) FILTER (WHERE url = '/signup') AS reached
  FROM hits GROUP BY user_id, first
)
SELECT CAST(first AS DATE) AS first_active_date, first_channel, COUNT(*) AS n_users,
       COUNT(reached) AS n_signup_users, COUNT(reached) / COUNT(*) AS pct_signup,
       AVG(epoch_us(reached) - epoch_us(first)) AS avg_us_to_signup
FROM users GROUP BY 1, 2
"""

PAGE_FLOW_SQL = """
WITH views AS (SELECT DISTINCT user_id, event_time, url FROM web_events WHERE user_id IS NOT NULL),
placed AS (
  SELECT url, lag(url) OVER w AS before, event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE AS follows,
         lead(event_time) OVER w - event_time <= INTERVAL 30 MINUTE AS goes_on
  FROM views WINDOW w AS (PARTITION BY user_id ORDER BY event_time, url)
),
steps AS (
  SELECT CASE WHEN follows THEN before END AS from_url, url AS to_url FROM placed
  UNION ALL SELECT url, NULL FROM placed WHERE goes_on IS NOT TRUE
)
SELECT from_url, to_url, COUNT(*) AS n_steps, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_url) AS pct_steps
FROM steps GROUP BY from_url, to_url
"""

LOGGED_OUT_HITS_SQL = """
WITH own AS (
  SELECT device_id, event_time, MIN(user_id) AS user_id FROM web_events
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id, event_time
),
firsts AS (SELECT device_id, arg_min(user_id, event_time) AS user_id FROM own GROUP BY device_id),
assigned AS (
  SELECT COALESCE(w.user_id, own.user_id, firsts.user_id) AS assigned, w.user_id, w.event_time
  FROM web_events w
  ASOF LEFT JOIN own ON w.device_id = own.device_id AND w.event_time >= own.event_time
  LEFT JOIN firsts ON w.device_id = firsts.device_id
)
SELECT assigned AS user_id, COUNT(user_id) AS n_own_hits, COUNT(*) - COUNT(user_id) AS n_assigned_hits,
       MIN(event_time) AS first_seen
FROM assigned GROUP BY assigned
"""
