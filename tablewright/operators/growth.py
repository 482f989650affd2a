"""Growth accounting: daily and weekly user states, state counts, retention.

States for day D, with f the first active date and g = D minus the latest
active date before D:

| State       | Daily             | Weekly                          | Weekly, literal            |
|-------------|-------------------|---------------------------------|----------------------------|
| New         | D = f             | D = f                           | D = f                      |
| Retained    | active, g = 1     | active, g <= 7; idle, g < 7     | g <= 8, active or idle     |
| Resurrected | active, g > 1     | active, g > 7                   | active, g > 7              |
| Churned     | idle, g = 1       | idle, g = 7                     | never                      |
| Stale       | idle, g > 1       | idle, g > 7                     | otherwise                  |

The literal weekly rule reproduces a ladder whose Churned branch is shadowed
by the Retained test before it.

``growth_backfill`` builds every day at once from each user's sorted date
set (one shuffle by user); ``growth_step`` advances a stored snapshot by one
day with one full outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import concat_arrays, first_element, last_element, sunday_dow
from tablewright.operators.activity import user_active_dates, users_active_on

ACTIVE_STATES = ("New", "Retained", "Resurrected")


def daily_state(is_new: Column, is_active: Column, gap: Column) -> Column:
    return (
        F.when(is_new, "New")
        .when(is_active & (gap == 1), "Retained")
        .when(is_active, "Resurrected")
        .when(gap == 1, "Churned")
        .otherwise("Stale")
    )


def weekly_state(is_new: Column, is_active: Column, gap: Column, literal: bool = False) -> Column:
    if literal:
        return (
            F.when(is_new, "New")
            .when(is_active & (gap > 7), "Resurrected")
            .when(gap <= 8, "Retained")
            .otherwise("Stale")
        )
    return (
        F.when(is_new, "New")
        .when(is_active & (gap <= 7), "Retained")
        .when(is_active, "Resurrected")
        .when(gap < 7, "Retained")
        .when(gap == 7, "Churned")
        .otherwise("Stale")
    )


def growth_backfill(
    active: DataFrame,
    end: dt.date,
    user: str = "user_id",
    emit_from: dt.date | None = None,
    literal: bool = False,
) -> DataFrame:
    """Growth snapshots for every day from each user's first activity to ``end``.

    ``active`` is ``(user, active_date)`` from ``active_days``. With
    ``emit_from`` only days from then on are produced (one day's snapshot when
    it equals ``end``).
    """
    per_user = user_active_dates(active.where(F.col("active_date") <= F.lit(end)), user)
    first = first_element("dates")
    start_day = F.greatest(first, F.lit(emit_from)) if emit_from is not None else first
    rows = per_user.select(
        user, "dates", F.explode(F.sequence(start_day, F.lit(end))).alias("date")
    )
    day = F.col("date")
    dates_up_to = F.filter("dates", lambda d: d <= day)
    prev_active = last_element(F.filter("dates", lambda d: d < day))
    is_active = F.array_contains("dates", day)
    is_new = day == first_element("dates")
    gap = F.datediff(day, prev_active)
    return rows.select(
        user,
        first_element("dates").alias("first_active_date"),
        last_element(dates_up_to).alias("last_active_date"),
        daily_state(is_new, is_active, gap).alias("daily_active_state"),
        weekly_state(is_new, is_active, gap, literal).alias("weekly_active_state"),
        dates_up_to.alias("dates_active"),
        day.alias("date"),
    )


def growth_snapshot(
    active: DataFrame, as_of: dt.date, user: str = "user_id", literal: bool = False
) -> DataFrame:
    """The growth snapshot of one day, straight from the activity."""
    return growth_backfill(active, as_of, user, emit_from=as_of, literal=literal)


def growth_step(
    prev: DataFrame,
    active: DataFrame,
    day: dt.date,
    user: str = "user_id",
    literal: bool = False,
) -> DataFrame:
    """Advance yesterday's snapshot ``prev`` by one day of activity.

    Keeps the first activity, moves the last activity, assigns both states and
    appends ``day`` to the list of active users.
    """
    today = users_active_on(active, day, user).withColumn("_active", F.lit(True))
    known = prev.select(
        user,
        F.col("first_active_date").alias("_first"),
        F.col("last_active_date").alias("_last"),
        F.col("dates_active").alias("_dates"),
        F.lit(True).alias("_known"),
    )
    joined = known.join(today, user, "full_outer")
    is_active = F.coalesce(F.col("_active"), F.lit(False))
    is_new = F.col("_known").isNull()
    gap = F.datediff(F.lit(day), F.col("_last"))
    dates = F.when(
        is_active, concat_arrays(F.col("_dates"), F.array(F.lit(day)), "date")
    ).otherwise(F.col("_dates"))
    return joined.select(
        user,
        F.coalesce(F.col("_first"), F.lit(day)).alias("first_active_date"),
        F.when(is_active, F.lit(day)).otherwise(F.col("_last")).alias("last_active_date"),
        daily_state(is_new, is_active, gap).alias("daily_active_state"),
        weekly_state(is_new, is_active, gap, literal).alias("weekly_active_state"),
        dates.alias("dates_active"),
        F.lit(day).alias("date"),
    )


def state_counts(snapshots: DataFrame, state: str = "daily_active_state") -> DataFrame:
    """Users per date and state (states absent on a date have no row)."""
    return snapshots.groupBy("date", state).agg(F.count(F.lit(1)).alias("n_users"))


def retention_curve(snapshots: DataFrame, active_states=ACTIVE_STATES) -> DataFrame:
    """Share of users active N days after their first activity, by starting weekday."""
    return retention_by_state(snapshots, "daily_active_state", active_states)


def retention_from_activity(
    active: DataFrame,
    start: dt.date,
    end: dt.date,
    user: str = "user_id",
    window_days: int = 1,
) -> DataFrame:
    """Retention curve straight from active dates, without per-day snapshots.

    A user first seen on f is in the curve at every offset s from 0 to
    ``end - f``. With ``window_days=1`` the user counts as active at s when
    f + s is an active date (the daily states New, Retained, Resurrected);
    with 7, when some active date lies in the 7 days ending at f + s (the
    weekly active states). Each active date d therefore marks the offsets
    from d to the earlier of d + window and the next active date, which
    become a +1 and a -1; a running sum gives the active counts and a suffix
    sum of span ends the user counts, over at most 7 x period-length
    (weekday, offset) cells. Equals ``retention_by_state`` of the snapshots.
    """
    per_user = user_active_dates(active.where(F.col("active_date") <= F.lit(end)), user)
    first = first_element("dates")
    limit = F.datediff(F.lit(end), first) + 1

    def mark(d: Column, i: Column) -> Column:
        nxt = F.try_element_at("dates", i + 2)
        close = F.least(F.date_add(d, window_days), F.coalesce(nxt, F.date_add(d, window_days)))
        return F.array(
            F.struct(F.datediff(d, first).alias("s"), F.lit(1).alias("a"), F.lit(0).alias("u")),
            F.struct(
                F.least(F.datediff(close, first), limit).alias("s"),
                F.lit(-1).alias("a"),
                F.lit(0).alias("u"),
            ),
        )

    marks = F.concat(
        F.flatten(F.transform("dates", mark)),
        F.array(F.struct((limit - 1).alias("s"), F.lit(0).alias("a"), F.lit(1).alias("u"))),
    )
    per_cell = per_user.select(sunday_dow(first).alias("dow"), F.inline(marks))
    n_offsets = (end - start).days + 1
    spark = active.sparkSession
    zeros = spark.range(n_offsets).select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("dow"),
        F.col("id").cast("int").alias("s"),
        F.lit(0).alias("a"),
        F.lit(0).alias("u"),
    )
    cells = (
        per_cell.unionByName(zeros)
        .groupBy("dow", "s")
        .agg(F.sum("a").alias("_opened"), F.sum("u").alias("_ending"))
    )
    earlier = Window.partitionBy("dow").orderBy("s").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later = Window.partitionBy("dow").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = cells.withColumn("number_active", F.sum("_opened").over(earlier).cast("long")).withColumn(
        "n_users", F.sum("_ending").over(later).cast("long")
    )
    return curve.where((F.col("n_users") > 0) & (F.col("s") < n_offsets)).select(
        F.col("dow").cast("int").alias("dow"),
        F.col("s").cast("int").alias("days_since_first_active"),
        "number_active",
        "n_users",
        (F.col("number_active") / F.col("n_users")).alias("pct_active"),
    )


def retention_by_first(events: DataFrame, end: dt.date, trait: Column, name: str, user: str = "user_id") -> DataFrame:
    """Share of users active N days after their first activity, by what ``trait`` says of their first event.

    ``events`` begin with the period. Of several first events at one time the least trait counts. Users are one row
    each after the only large shuffle, and their days are counted as they unfold, before the next one.
    """
    known = events.where(F.col(user).isNotNull() & (F.to_date("event_time") <= F.lit(end)))
    users = known.groupBy(user).agg(
        F.collect_set(F.to_date("event_time")).alias("dates"), F.min(F.struct("event_time", trait.alias("trait"))).alias("first")
    )
    day = F.to_date("first.event_time")
    offsets = users.select(
        "dates", day.alias("day"), F.col("first.trait").alias(name),
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(end), day))).alias("days_since_first_active"),
    )
    active = F.array_contains("dates", F.date_add("day", F.col("days_since_first_active")))
    return offsets.groupBy(name, "days_since_first_active").agg(
        F.count_if(active).alias("number_active"),
        F.count(F.lit(1)).alias("n_users"),
        (F.count_if(active) / F.count(F.lit(1))).alias("pct_active"),
    )


GROWTH_STATES = ("New", "Retained", "Resurrected", "Churned", "Stale")


def state_counts_from_activity(
    active: DataFrame,
    start: dt.date,
    end: dt.date,
    weekly: bool = False,
    user: str = "user_id",
) -> DataFrame:
    """Users per date and growth state straight from active dates.

    Each active date d (previous active date p, next one n) fixes the state
    of d itself, and the idle stretch after it until n splits into day ranges:
    daily, Churned on d + 1 and Stale after; weekly, Retained on d + 1 to
    d + 6, Churned on d + 7 and Stale after. Every range becomes a +1 and a -1
    at its ends and a running sum per state gives the counts, so a user adds
    a few rows per active date instead of one row per day. Equals
    ``state_counts`` of the snapshots; states absent on a date have no row.
    """
    limit = F.lit(end + dt.timedelta(days=1))
    per_user = user_active_dates(active.where(F.col("active_date") <= F.lit(end)), user)
    dates = per_user.select(
        F.inline(
            F.transform(
                "dates",
                lambda d, i: F.struct(
                    d.alias("d"),
                    F.when(i > 0, F.element_at("dates", F.greatest(i, F.lit(1)))).alias("p"),
                    F.try_element_at("dates", i + 2).alias("n"),
                ),
            )
        )
    )
    d, p, n = F.col("d"), F.col("p"), F.col("n")
    stop = F.least(F.coalesce(n, limit), limit)
    bound = 7 if weekly else 1
    own = (
        F.when(p.isNull(), F.lit("New"))
        .when(F.datediff(d, p) <= bound, F.lit("Retained"))
        .otherwise(F.lit("Resurrected"))
    )

    def span(state: Column, lo: Column, hi: Column) -> Column:
        return F.struct(state.alias("state"), lo.alias("lo"), F.least(hi, stop).alias("hi"))

    if weekly:
        idle = [
            span(F.lit("Retained"), F.date_add(d, 1), F.date_add(d, 7)),
            span(F.lit("Churned"), F.date_add(d, 7), F.date_add(d, 8)),
            span(F.lit("Stale"), F.date_add(d, 8), stop),
        ]
    else:
        idle = [
            span(F.lit("Churned"), F.date_add(d, 1), F.date_add(d, 2)),
            span(F.lit("Stale"), F.date_add(d, 2), stop),
        ]
    spans = dates.select(
        F.inline(F.array(F.struct(own.alias("state"), d.alias("lo"), F.date_add(d, 1).alias("hi")), *idle))
    ).where(F.col("lo") < F.col("hi"))
    edges = spans.select(
        F.inline(
            F.array(
                F.struct(F.col("state"), F.col("lo").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col("state"), F.col("hi").alias("day"), F.lit(-1).alias("delta")),
            )
        )
    )
    spark = active.sparkSession
    zeros = spark.range((end - start).days + 1).select(
        F.explode(F.array(*[F.lit(x) for x in GROWTH_STATES])).alias("state"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"),
        F.lit(0).alias("delta"),
    )
    per_day = edges.unionByName(zeros).groupBy("state", "day").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("state").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state_col = "weekly_active_state" if weekly else "daily_active_state"
    counts = per_day.withColumn("n_users", F.sum("delta").over(running).cast("long"))
    return counts.where(
        (F.col("n_users") > 0) & (F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))
    ).select(F.col("day").alias("date"), F.col("state").alias(state_col), "n_users")


def retention_by_state(snapshots: DataFrame, state: str, active_states=ACTIVE_STATES) -> DataFrame:
    """Retention curve over any state column (daily or weekly)."""
    active = F.col(state).isin(*active_states)
    return (
        snapshots.groupBy(
            sunday_dow("first_active_date").alias("dow"),
            F.datediff("date", "first_active_date").alias("days_since_first_active"),
        )
        .agg(F.count_if(active).alias("number_active"), F.count(F.lit(1)).alias("n_users"))
        .withColumn("pct_active", F.col("number_active") / F.col("n_users"))
    )


def accounting_identity(snapshots: DataFrame) -> DataFrame:
    """Per day, active users against yesterday's active plus New and Resurrected minus Churned.

    ``gap`` is zero on every day when the daily states are consistent. The
    per-day counts come from one aggregate; the day-to-day comparison runs
    on one row per day.
    """
    state = F.col("daily_active_state")
    per_day = snapshots.groupBy("date").agg(
        F.count_if(state.isin(*ACTIVE_STATES)).alias("active"),
        F.count_if(state == "New").alias("new"),
        F.count_if(state == "Resurrected").alias("resurrected"),
        F.count_if(state == "Churned").alias("churned"),
    )
    prev = per_day.select(F.date_add("date", 1).alias("date"), F.col("active").alias("active_before"))
    joined = per_day.join(prev, "date", "left")
    before = F.coalesce(F.col("active_before"), F.lit(0))
    expected = before + F.col("new") + F.col("resurrected") - F.col("churned")
    return joined.select(
        "date",
        "active",
        before.alias("active_before"),
        "new",
        "resurrected",
        "churned",
        (F.col("active") - expected).alias("gap"),
    )
