"""Compact user activity: active-date lists, 32-bit activity masks and counts.

Every operator starts from ``active_days``: one (user, date) pair per page hit
of a signed-in user inside the period. Per-user work first collapses those
pairs into the user's sorted set of distinct dates with a map-side combined
aggregate, so a user with millions of hits costs one small array per task
before the shuffle. That array is bounded by the number of days in the period,
and every snapshot and mask below is computed inside its row with
higher-order functions, without a calendar cross join. The daily, weekly and
monthly counts turn each active date into window edges and sum them per day,
so their later shuffles carry one small row per day and window kind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import (
    WEEK_BITS,
    bit_at,
    bits32,
    concat_arrays,
    first_element,
)


def active_days(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    user: str = "user_id",
    ts: str = "event_time",
) -> DataFrame:
    """``(user, active_date)`` for each hit of a non-NULL user from ``start`` to ``end``.

    Rows repeat once per hit; consumers aggregate. The date filter on
    ``to_date(ts)`` reaches the Parquet scan as a timestamp range.
    """
    day = F.to_date(F.col(ts))
    return events.where(
        F.col(user).isNotNull() & (day >= F.lit(start)) & (day <= F.lit(end))
    ).select(F.col(user), day.alias("active_date"))


def user_active_dates(active: DataFrame, user: str = "user_id") -> DataFrame:
    """``(user, dates)``: each user's distinct active dates, oldest first."""
    return active.groupBy(user).agg(F.array_sort(F.collect_set("active_date")).alias("dates"))


def users_active_on(active: DataFrame, day: dt.date, user: str = "user_id") -> DataFrame:
    """Distinct users active on ``day``."""
    return active.where(F.col("active_date") == F.lit(day)).select(user).distinct()


def _dates_up_to(dates: Column, day: Column) -> Column:
    return F.filter(dates, lambda d: d <= day)


def datelist_backfill(
    active: DataFrame, end: dt.date, user: str = "user_id", emit_from: dt.date | None = None
) -> DataFrame:
    """Every day's date-list snapshot in one pass.

    One row per user and date T from the user's first active date (or
    ``emit_from`` if later) to ``end``; ``dates_active`` holds the distinct
    active dates up to T, newest first.
    """
    per_user = user_active_dates(active.where(F.col("active_date") <= F.lit(end)), user)
    first = first_element("dates")
    if emit_from is not None:
        first = F.greatest(first, F.lit(emit_from))
    rows = per_user.select(
        user, "dates", F.explode(F.sequence(first, F.lit(end))).alias("date")
    )
    return rows.select(
        user,
        F.reverse(_dates_up_to(F.col("dates"), F.col("date"))).alias("dates_active"),
        "date",
    )


def datelist_snapshot(active: DataFrame, as_of: dt.date, user: str = "user_id") -> DataFrame:
    """The date-list snapshot for one day, straight from the activity."""
    return datelist_backfill(active, as_of, user, emit_from=as_of)


def datelist_step(
    prev: DataFrame, active: DataFrame, day: dt.date, user: str = "user_id"
) -> DataFrame:
    """Advance a date-list snapshot by one day.

    ``prev`` is the snapshot of the day before. Users active on ``day`` get it
    prepended; everyone else is carried unchanged. The list is never trimmed.
    """
    today = users_active_on(active, day, user).withColumn("_active", F.lit(True))
    joined = prev.select(user, F.col("dates_active").alias("_prev")).join(
        today, user, "full_outer"
    )
    dates = F.when(
        F.col("_active"), concat_arrays(F.array(F.lit(day)), F.col("_prev"), "date")
    ).otherwise(F.col("_prev"))
    return joined.select(user, dates.alias("dates_active"), F.lit(day).alias("date"))


def activity_bitmask(
    snapshot: DataFrame, as_of: dt.date, start: dt.date, user: str = "user_id"
) -> DataFrame:
    """Pack the last 32 days into a mask: bit ``31 - k`` is set when active on ``as_of - k``.

    Only dates from ``start`` to ``as_of`` count. The mask is folded from the
    row's own date list.
    """
    as_of_c = F.lit(as_of)
    low = F.greatest(F.lit(start), F.date_sub(as_of_c, 31))
    window = F.filter("dates_active", lambda d: (d >= low) & (d <= as_of_c))
    mask = F.aggregate(
        window,
        F.lit(0).cast("long"),
        lambda acc, d: acc.bitwiseOR(bit_at(F.lit(31) - F.datediff(as_of_c, d))),
    )
    return snapshot.select(user, mask.alias("mask")).withColumn("bits", bits32("mask"))


def activity_bitmask_literal(
    snapshot: DataFrame, as_of: dt.date, start: dt.date, user: str = "user_id"
) -> DataFrame:
    """The mask with a reversed containment test and weights ``2^(32 - age)``.

    A calendar date ``c`` from ``start`` to ``as_of`` counts only when every
    element of the user's list equals ``c``; each counted date adds
    ``2^(32 - (as_of - c))`` and the sum keeps its low 32 bits, so activity on
    ``as_of`` itself adds nothing.
    """
    as_of_c = F.lit(as_of)
    calendar = F.sequence(F.lit(start), as_of_c)
    counted = F.filter(calendar, lambda c: F.forall("dates_active", lambda d: d == c))

    def weight(c: Column) -> Column:
        exponent = F.lit(32) - F.datediff(as_of_c, c)
        return F.when(exponent.between(0, 62), bit_at(exponent)).otherwise(F.lit(0).cast("long"))

    total = F.aggregate(counted, F.lit(0).cast("long"), lambda acc, c: acc + weight(c))
    mask = total.bitwiseAND(F.lit(0xFFFFFFFF))
    return snapshot.select(user, mask.alias("mask")).withColumn("bits", bits32("mask"))


def activity_flags(masks: DataFrame, user: str = "user_id") -> DataFrame:
    """Monthly active: any bit set. Weekly active: any of the seven leftmost bits."""
    return masks.select(
        user,
        (F.bit_count("mask") > 0).alias("dim_is_monthly_active"),
        (F.col("mask").bitwiseAND(F.lit(WEEK_BITS)) != 0).alias("dim_is_weekly_active"),
        F.bit_count("mask").cast("int").alias("n_active_days"),
    )


# Window lengths of the active-user counts, in days ending on the counted day.
COUNT_WINDOWS = (("daily_active", 1), ("weekly_active", 7), ("monthly_active", 32))


def active_user_counts(
    active: DataFrame, start: dt.date, end: dt.date, user: str = "user_id"
) -> DataFrame:
    """Daily, weekly (7-day) and monthly (32-day) active users for each day.

    A user is counted on day D by a window of length w when some active date
    d has d <= D < d + w. Each active date therefore opens the user's window
    at d and closes it at d + w, or earlier at the user's next active date,
    which takes over. So each user contributes one +1 and one -1 per active
    date and window, nothing per idle day; the deltas are summed per day on
    the map side and a running sum per window kind gives the counts. Days
    without any user get zeros.
    """
    per_user = user_active_dates(active, user)
    spans = per_user.select(
        F.inline(
            F.transform(
                "dates",
                lambda d, i: F.struct(
                    d.alias("day"), F.try_element_at("dates", i + 2).alias("next_day")
                ),
            )
        )
    )
    deltas = []
    for kind, width in COUNT_WINDOWS:
        close = F.least(F.date_add("day", width), F.coalesce("next_day", F.date_add("day", width)))
        deltas.append(F.struct(F.lit(kind).alias("kind"), F.col("day").alias("day"), F.lit(1).alias("delta")))
        deltas.append(F.struct(F.lit(kind).alias("kind"), close.alias("day"), F.lit(-1).alias("delta")))
    changes = spans.select(F.inline(F.array(*deltas))).where(F.col("day") <= F.lit(end))
    spark = active.sparkSession
    n_days = (end - start).days + 1
    zeros = spark.range(n_days).select(
        F.explode(F.array(*[F.lit(k) for k, _ in COUNT_WINDOWS])).alias("kind"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"),
        F.lit(0).alias("delta"),
    )
    per_day = changes.unionByName(zeros).groupBy("kind", "day").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("kind").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = per_day.withColumn("n", F.sum("delta").over(running).cast("long")).where(
        F.col("day") >= F.lit(start)
    )
    return counts.groupBy(F.col("day").alias("date")).agg(
        *[F.max(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k, _ in COUNT_WINDOWS]
    )


def approx_daily_users(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "event_time",
    relative_error: float = 0.01,
) -> DataFrame:
    """Approximate distinct signed-in users per calendar day (HyperLogLog++)."""
    return events.groupBy(F.to_date(F.col(ts)).alias("date")).agg(
        F.approx_count_distinct(user, relative_error).cast("long").alias("approx_users")
    )
