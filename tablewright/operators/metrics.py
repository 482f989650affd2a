"""Reduced facts: one array of daily values per user, month and metric.

Element ``i`` (1-based) of ``metric_array`` is the metric on day ``i`` of the
month, 0 on idle days. Arrays are built from conditional counts in a single
map-side combined aggregate, so a user with millions of hits adds one partial
row per task to the shuffle.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def month_hits(
    events: DataFrame,
    month_start: dt.date,
    through_day: int,
    user: str = "user_id",
    ts: str = "event_time",
) -> DataFrame:
    """``(user, pos)``: one row per hit of a non-NULL user on days 1..``through_day``."""
    day = F.to_date(F.col(ts))
    last = month_start + dt.timedelta(days=through_day - 1)
    return events.where(
        F.col(user).isNotNull() & (day >= F.lit(month_start)) & (day <= F.lit(last))
    ).select(user, (F.datediff(day, F.lit(month_start)) + 1).alias("pos"))


def array_metric_backfill(
    events: DataFrame,
    month_start: dt.date,
    through_day: int,
    metric_name: str,
    user: str = "user_id",
    ts: str = "event_time",
) -> DataFrame:
    """Each user's array of daily hit counts for days 1..``through_day`` in one pass."""
    hits = month_hits(events, month_start, through_day, user, ts)
    counts = [
        F.count_if(F.col("pos") == i).cast("double") for i in range(1, through_day + 1)
    ]
    return hits.groupBy(user).agg(
        F.lit(month_start).alias("month_start"),
        F.lit(metric_name).alias("metric_name"),
        F.array(*counts).alias("metric_array"),
    )


def array_metric_step(
    prev: DataFrame,
    events: DataFrame,
    month_start: dt.date,
    day: int,
    metric_name: str,
    user: str = "user_id",
    ts: str = "event_time",
) -> DataFrame:
    """Write day ``day``'s hit counts at position ``day`` of each user's array.

    ``prev`` holds the month's stored arrays. Gaps before ``day`` are padded
    with 0 and longer arrays keep their tail, so rerunning any day changes
    nothing. Users idle on ``day`` get 0 there; new users get zeros before.
    """
    on_day = month_start + dt.timedelta(days=day - 1)
    today = (
        events.where(F.col(user).isNotNull() & (F.to_date(F.col(ts)) == F.lit(on_day)))
        .groupBy(user)
        .agg(F.count(F.lit(1)).cast("double").alias("_hits"))
    )
    stored = prev.where(
        (F.col("month_start") == F.lit(month_start)) & (F.col("metric_name") == F.lit(metric_name))
    ).select(user, F.col("metric_array").alias("_prev"))
    joined = stored.join(today, user, "full_outer")
    length = F.greatest(F.lit(day), F.coalesce(F.size("_prev"), F.lit(0)))

    def element(i: Column) -> Column:
        kept = F.coalesce(F.try_element_at("_prev", i), F.lit(0.0))
        return F.when(i == day, F.coalesce(F.col("_hits"), F.lit(0.0))).otherwise(kept)

    return joined.select(
        user,
        F.lit(month_start).alias("month_start"),
        F.lit(metric_name).alias("metric_name"),
        F.transform(F.sequence(F.lit(1), length), element).alias("metric_array"),
    )


def array_metric_sum(
    metrics: DataFrame,
    by: tuple[str, ...] = ("metric_name", "month_start"),
    width: int | None = None,
) -> DataFrame:
    """Element-wise sum of the arrays per group.

    With a known ``width`` this is one aggregate of ``width`` sums (positions
    past an array's end add nothing). Without it, positions are exploded and
    regrouped.
    """
    if width is not None:
        sums = [F.sum(F.try_element_at("metric_array", F.lit(i))) for i in range(1, width + 1)]
        return metrics.groupBy(*by).agg(F.array(*sums).alias("summed_array"))
    exploded = metrics.select(*by, F.posexplode("metric_array").alias("pos", "value"))
    per_pos = exploded.groupBy(*by, "pos").agg(F.sum("value").alias("value"))
    return per_pos.groupBy(*by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda s: s["value"]
        ).alias("summed_array")
    )


def array_metric_daily(summed: DataFrame) -> DataFrame:
    """One row per metric and calendar day: position ``i`` is ``month_start + i - 1``."""
    return summed.select(
        "metric_name", "month_start", F.posexplode("summed_array").alias("pos", "value")
    ).select(
        "metric_name",
        F.date_add("month_start", F.col("pos")).alias("date"),
        "value",
    )


def monthly_metrics(events: DataFrame, pages: Sequence[tuple[str, str]]) -> DataFrame:
    """Each user's months and metrics with an array of daily counts, one element per day of the month.

    ``site_hits`` counts all hits; each (metric, url) of ``pages`` those of one page. Hits are counted
    per user and day before the shuffle, and a month's array is built from at most 31 such rows, whatever
    its length. Metrics without any hit in a month have no row.
    """
    counts = [F.count(F.lit(1)).alias("site_hits"), *[F.count_if(F.col("url") == url).alias(name) for name, url in pages]]
    names = ["site_hits", *[name for name, _ in pages]]
    daily = events.where("user_id is not null").groupBy("user_id", F.to_date("event_time").alias("_day")).agg(*counts)
    month = F.trunc("_day", "month").alias("month_start")
    months = daily.groupBy("user_id", month).agg(
        *[F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("_day"), F.col(name)))).alias(name) for name in names]
    )

    def array(name: str) -> Column:
        days = F.sequence(F.lit(1), F.dayofmonth(F.last_day("month_start")))
        return F.transform(days, lambda day: F.coalesce(F.try_element_at(name, day), F.lit(0)).cast("double"))

    rows = F.array(*[F.struct(F.lit(name).alias("metric_name"), array(name).alias("metric_array")) for name in names])
    return months.select("user_id", "month_start", F.inline(rows)).where(F.exists("metric_array", lambda n: n > 0))
