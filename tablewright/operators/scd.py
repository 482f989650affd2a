"""Type-2 slowly changing dimensions: validity intervals of tracked attributes.

Intervals are inclusive at both ends; ``current_season`` stamps the as-of
period and an interval is open when it ends there. Change tests compare
NULLs as equal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("scoring_class", "is_active")


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def scd2_streaks(
    snapshots: DataFrame,
    key: str = "player_name",
    period: str = "current_season",
    tracked: Sequence[str] = TRACKED,
) -> DataFrame:
    """Flag changes from the previous period and number the unchanged streaks from 0.

    Both window columns share one partitioning by entity, so the later
    aggregate by (entity, streak) needs no further shuffle.
    """
    w = Window.partitionBy(key).orderBy(period)
    first_row = F.lag(period).over(w).isNull()
    unchanged = _same([F.col(t) for t in tracked], [F.lag(t).over(w) for t in tracked])
    changed = F.when(first_row | unchanged, F.lit(0)).otherwise(F.lit(1))
    with_change = snapshots.select(key, period, *tracked, changed.alias("changed"))
    running = Window.partitionBy(key).orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return with_change.withColumn("streak", F.sum("changed").over(running).cast("int"))


def scd2_backfill(
    snapshots: DataFrame,
    as_of: int,
    key: str = "player_name",
    period: str = "current_season",
    tracked: Sequence[str] = TRACKED,
) -> DataFrame:
    """Collapse each streak into one interval, as of ``as_of``."""
    streaks = scd2_streaks(snapshots.where(F.col(period) <= as_of), key, period, tracked)
    return streaks.groupBy(key, "streak", *tracked).agg(
        F.min(period).cast("int").alias("start_season"),
        F.max(period).cast("int").alias("end_season"),
    ).select(key, *tracked, "start_season", "end_season", F.lit(as_of).alias("current_season"))


def scd2_backfill_literal(
    snapshots: DataFrame,
    as_of: int,
    key: str = "player_name",
    period: str = "current_season",
    tracked: Sequence[str] = TRACKED,
) -> DataFrame:
    """The as-written build, grouped by period, so every interval is one period long."""
    return snapshots.where(F.col(period) <= as_of).select(
        key,
        *tracked,
        F.col(period).cast("int").alias("start_season"),
        F.col(period).cast("int").alias("end_season"),
        F.lit(as_of).alias("current_season"),
    )


def _interval(cls: Column, active: Column, start: Column, end: Column) -> Column:
    return F.struct(
        cls.cast("string").alias("scoring_class"),
        active.cast("boolean").alias("is_active"),
        start.cast("int").alias("start_season"),
        end.cast("int").alias("end_season"),
    )


def scd2_incremental(
    prev: DataFrame,
    snapshot: DataFrame,
    as_of: int,
    key: str = "player_name",
) -> DataFrame:
    """Extend the as-of ``as_of - 1`` table by the snapshot of ``as_of``.

    One full outer join of the open intervals with the snapshot decides each
    entity: extend when unchanged, close-and-open when changed, open for a new
    entity, keep unextended for an absent one. Closed intervals pass through.
    """
    before = as_of - 1
    closed = prev.where(F.col("end_season") < before).select(
        key, "scoring_class", "is_active", "start_season", "end_season"
    )
    open_ = prev.where(F.col("end_season") == before).select(
        key,
        F.col("scoring_class").alias("_o_class"),
        F.col("is_active").alias("_o_active"),
        F.col("start_season").alias("_o_start"),
        F.col("end_season").alias("_o_end"),
        F.lit(True).alias("_open"),
    )
    snap = snapshot.select(
        key,
        F.col("scoring_class").alias("_n_class"),
        F.col("is_active").alias("_n_active"),
        F.lit(True).alias("_new"),
    )
    joined = open_.join(snap, key, "full_outer")
    has_open = F.col("_open").isNotNull()
    has_new = F.col("_new").isNotNull()
    same = _same([F.col("_o_class"), F.col("_o_active")], [F.col("_n_class"), F.col("_n_active")])
    old = _interval(F.col("_o_class"), F.col("_o_active"), F.col("_o_start"), F.col("_o_end"))
    extended = _interval(F.col("_o_class"), F.col("_o_active"), F.col("_o_start"), F.lit(as_of))
    fresh = _interval(F.col("_n_class"), F.col("_n_active"), F.lit(as_of), F.lit(as_of))
    records = (
        F.when(has_open & has_new & same, F.array(extended))
        .when(has_open & has_new, F.array(old, fresh))
        .when(has_new, F.array(fresh))
        .otherwise(F.array(old))
    )
    changed = joined.select(key, F.inline(records))
    return closed.unionByName(changed).withColumn("current_season", F.lit(as_of))


def scd2_incremental_literal(
    prev: DataFrame,
    snapshot: DataFrame,
    as_of: int,
    key: str = "player_name",
) -> DataFrame:
    """The as-written increment with its four branches and plain comparisons.

    Historical rows, unchanged rows (matched and equal under ``=``), changed
    rows (unequal under ``<>``, or no open interval) emitted as the old and
    the new interval, and new rows (no open interval). A new entity thus
    yields an all-NULL old interval and its new row twice; an entity missing
    from the snapshot loses its open interval. No as-of column. Computed with
    a single left join instead of three.
    """
    before = as_of - 1
    hist = prev.where(F.col("end_season") < before).select(
        key, "scoring_class", "is_active", "start_season", "end_season"
    )
    last = prev.where(F.col("end_season") == before).select(
        key,
        F.col("scoring_class").alias("_o_class"),
        F.col("is_active").alias("_o_active"),
        F.col("start_season").alias("_o_start"),
        F.col("end_season").alias("_o_end"),
        F.lit(True).alias("_matched"),
    )
    ts = snapshot.select(
        key, F.col("scoring_class").alias("_n_class"), F.col("is_active").alias("_n_active")
    )
    joined = ts.join(last, key, "left")
    matched = F.col("_matched").isNotNull()
    unchanged = F.coalesce(
        matched
        & (F.col("_n_class") == F.col("_o_class"))
        & (F.col("_n_active") == F.col("_o_active")),
        F.lit(False),
    )
    differs = F.coalesce(
        (F.col("_n_class") != F.col("_o_class")) | (F.col("_n_active") != F.col("_o_active")),
        F.lit(False),
    ) | ~matched
    kept = _interval(F.col("_n_class"), F.col("_n_active"), F.col("_o_start"), F.lit(as_of))
    old = _interval(F.col("_o_class"), F.col("_o_active"), F.col("_o_start"), F.col("_o_end"))
    fresh = _interval(F.col("_n_class"), F.col("_n_active"), F.lit(as_of), F.lit(as_of))
    none = F.array().cast(
        "array<struct<scoring_class:string,is_active:boolean,start_season:int,end_season:int>>"
    )
    records = F.concat(
        F.when(unchanged, F.array(kept)).otherwise(none),
        F.when(differs, F.array(old, fresh)).otherwise(none),
        F.when(~matched, F.array(fresh)).otherwise(none),
    )
    return hist.unionByName(joined.select(key, F.inline(records)))


def scd2_expand(
    intervals: DataFrame,
    key: str = "player_name",
    tracked: Sequence[str] = TRACKED,
    period: str = "current_season",
) -> DataFrame:
    """Expand each interval back into one row per period it covers.

    The inverse of ``scd2_backfill`` over dense snapshots: the result equals
    the snapshots' tracked columns, which makes it the check for a stored
    type-2 table.
    """
    return intervals.select(
        key,
        F.explode(F.sequence("start_season", "end_season")).alias(period),
        *tracked,
    )


def valid_at(
    rows: DataFrame, intervals: DataFrame, key: str, at: str, value: str, name: str = "player_name"
) -> DataFrame:
    """``rows`` with ``value`` of the interval that holds column ``at``; NULL where none does.

    ``key`` in ``rows`` is matched with ``name`` in ``intervals``, which don't overlap, so no row is repeated.
    """
    spans = intervals.select(
        F.col(name).alias("_name"), F.col("start_season").alias("_from"), F.col("end_season").alias("_to"), value
    )
    held = (F.col(key) == F.col("_name")) & F.col(at).between(F.col("_from"), F.col("_to"))
    return rows.join(spans, held, "left").drop("_name", "_from", "_to")
