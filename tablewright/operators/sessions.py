"""Visits of users to a site: sessions between pauses, and what a first visit led to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import referrer_channel
from tablewright.operators.web import epoch_micros


def user_sessions(
    events: DataFrame, rules: Sequence[tuple[str, str]], gap: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """One row per user and session: hits that follow each other at most ``gap`` apart.

    Time is cut into slices as long as the gap, so hits of one slice always share a session. Hits are
    summed up per user, slice and page before any shuffle, and sessions are joined from these sums: a user
    who never stops clicking costs a row per slice and page, not per hit. The sums are dealt by user once, and all later steps
    work where they lie. Hits without a user are left out.
    Of entries, exits and channels at the same time the least name counts.
    """
    width = gap // dt.timedelta(microseconds=1)
    hits = events.where("user_id is not null").select(
        "user_id", "url", "event_time", referrer_channel("referrer", rules).alias("channel"),
        F.floor(epoch_micros("event_time") / width).alias("slice"),
    )
    sums = [F.sum("n_hits").alias("n_hits"), F.min("first").alias("first"), F.max("last").alias("last")]
    pages = hits.groupBy("user_id", "slice", "url").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.min(F.struct("event_time", "channel")).alias("first"),
        F.max("event_time").alias("last"),
    ).repartition("user_id")
    by_user = Window.partitionBy("user_id").orderBy("slice")
    began = F.min("first.event_time").over(by_user.rangeBetween(Window.currentRow, Window.currentRow))
    pause = epoch_micros(began) - epoch_micros(F.max("last").over(by_user.rangeBetween(Window.unboundedPreceding, -1)))
    pages = pages.withColumn("begins", F.when(F.coalesce(pause > width, F.lit(True)), began))
    start = F.max("begins").over(by_user.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    pages = pages.withColumn("session_start", start).groupBy("user_id", "session_start", "url").agg(*sums)
    return pages.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("n_hits").alias("n_hits"),
        F.count(F.lit(1)).alias("n_pages"),
        F.min(F.struct("first.event_time", "url"))["url"].alias("entry_url"),
        F.min(F.struct(-epoch_micros("last"), "url"))["url"].alias("exit_url"),
        F.min("first")["channel"].alias("channel"),
    )


def first_visit_conversion(
    events: DataFrame, rules: Sequence[tuple[str, str]], goal: str = "/signup"
) -> DataFrame:
    """Per day and channel of users' first visit: users, those who reached page ``goal``, and how long that took."""
    users = events.where("user_id is not null").groupBy("user_id").agg(
        F.min(F.struct("event_time", referrer_channel("referrer", rules).alias("channel"))).alias("first"),
        F.min(F.when(F.col("url") == goal, F.col("event_time"))).alias("reached"),
    )
    took = epoch_micros("reached") - epoch_micros("first.event_time")
    return users.groupBy(
        F.to_date("first.event_time").alias("first_active_date"), F.col("first.channel").alias("first_channel")
    ).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count("reached").alias("n_signup_users"),
        (F.count("reached") / F.count(F.lit(1))).alias("pct_signup"),
        F.avg(took).alias("avg_us_to_signup"),
    )


def page_flow(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """How often each page follows each other one within a session, and begins (from null) or ends one (to null).

    Sessions are those of ``user_sessions``. Hits of one user, time and page are one view; at equal times views are in order
    of the page. Steps within a slice of time need only that slice. Between slices the first and last view of
    each are enough, so no task orders all views of a busy user. Hits without a user are left out.
    """
    width = gap // dt.timedelta(microseconds=1)
    views = events.where("user_id is not null").select(
        "user_id", F.floor(epoch_micros("event_time") / width).alias("slice"), "event_time", "url"
    )
    views = views.repartition("user_id", "slice")
    view, by_slice = F.struct("event_time", "url"), Window.partitionBy("user_id", "slice").orderBy("event_time", "url")
    # Hits of one view are neighbours in this order.
    inside = views.select("url", view.alias("view"), F.lag(view).over(by_slice).alias("before"))
    inside = inside.where("before is not null and not before <=> view").select(F.col("before.url").alias("from_url"), F.col("url").alias("to_url"))
    inside = inside.groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("n_steps"))

    by_user = Window.partitionBy("user_id").orderBy("slice")
    slices = views.groupBy("user_id", "slice").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    slices = slices.select(
        "first", "last", F.lag("last").over(by_user).alias("before"), F.lead("slice").over(by_user).isNull().alias("ends")
    )
    nothing = F.lit(None).cast("string")

    def step(start: Column, end: Column) -> Column:
        return F.struct(start.alias("from_url"), end.alias("to_url"))

    before, first, last = F.col("before.url"), F.col("first.url"), F.col("last.url")
    pause = epoch_micros("first.event_time") - epoch_micros("before.event_time")
    begun = (
        F.when(F.col("before").isNull(), F.array(step(nothing, first)))
        .when(pause > width, F.array(step(before, nothing), step(nothing, first)))
        .otherwise(F.array(step(before, first)))
    )
    ended = F.when(F.col("ends"), F.array(step(last, nothing))).otherwise(F.array().cast("array<struct<from_url:string,to_url:string>>"))
    between = slices.select(F.inline(F.concat(begun, ended))).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("n_steps"))
    steps = inside.union(between).groupBy("from_url", "to_url").agg(F.sum("n_steps").alias("n_steps"))
    share = F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_url"))
    return steps.select("from_url", "to_url", "n_steps", share.alias("pct_steps"))


def attributed_hits(events: DataFrame) -> DataFrame:
    """``events`` with ``assigned_user_id``: the hit's own user or, for a logged-out hit, the one who uses its device.

    That is the user of the device's latest signed-in hit until then, or else of its first one; of several at
    one time the least id. Logged-out hits without a device, or on one that nobody signed in on, stay null. Each
    hour of a device is looked through by itself and gets the latest user of the hours before. Hits without a device
    go the same way, so that they need no reading of their own; they are dealt by their exact times, as nothing is looked up for them.
    """
    has_device = F.col("device_id").isNotNull()
    hits = events.withColumn("_hour", F.when(has_device, F.date_trunc("hour", "event_time")).otherwise(F.col("event_time")))
    at_device = hits.where("device_id is not null")
    signed_in = has_device & F.col("user_id").isNotNull()
    latest = F.when(signed_in, F.struct("event_time", F.bitwise_not("user_id").alias("least")))  # the least id is the greatest here
    earliest = F.when(signed_in, F.struct("event_time", "user_id"))
    hours = at_device.groupBy("device_id", "_hour").agg(F.max(latest).alias("latest"), F.min(earliest).alias("earliest"))
    by_device = Window.partitionBy("device_id")
    earlier = by_device.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "device_id", "_hour", F.max("latest").over(earlier)["least"].alias("_before"), F.min("earliest").over(by_device)["user_id"].alias("_first")
    )
    so_far = Window.partitionBy("device_id", "_hour").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timed = hits.where("device_id is null or event_time is not null")
    found = timed.withColumn("_latest", F.max(latest).over(so_far)["least"]).join(hours, ["device_id", "_hour"], "left")
    user = F.coalesce("user_id", F.bitwise_not("_latest"), F.bitwise_not("_before"), "_first")
    return found.select(*events.columns, user.alias("assigned_user_id"))
