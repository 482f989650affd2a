"""Cumulative dimensions: one row per entity and period carrying its whole history.

``cumulate_step`` advances yesterday's snapshot by one period with a full
outer join. ``cumulate_backfill`` builds every period at once: each entity's
period structs are gathered into one sorted array by a single aggregate (the
array is bounded by the number of periods) and each period's history is a
filter of that array, so no period-by-period join chain is needed.

Static attributes follow one of two rules: ``latest`` keeps the value of the
latest period where it is not NULL (what repeated steps give), ``max`` takes
the all-time maximum (what the bulk build uses).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import (
    concat_arrays,
    first_element,
    last_element,
    ratio_unit_guard,
    scoring_class,
)

STATIC_ATTRS = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
HISTORY_TYPE = "struct<season:int,gp:int,pts:double,reb:double,ast:double>"


def season_stats(period: str = "season") -> Column:
    """The per-period stats struct; averages widened to double."""
    return F.struct(
        F.col(period).cast("int").alias("season"),
        F.col("gp").cast("int").alias("gp"),
        F.col("pts").cast("double").alias("pts"),
        F.col("reb").cast("double").alias("reb"),
        F.col("ast").cast("double").alias("ast"),
    )


def latest_value(attr: str, period: str = "season") -> Column:
    """Value of ``attr`` in the latest period where it is not NULL."""
    return F.max_by(F.col(attr), F.when(F.col(attr).isNotNull(), F.col(period)))


def _tier_columns(history: Column, period_value: Column) -> list[Column]:
    last = last_element(history)
    return [
        scoring_class(last["pts"]).alias("scoring_class"),
        (period_value - last["season"]).cast("int").alias("years_since_last_season"),
        (last["season"] == period_value).alias("is_active"),
    ]


def cumulate_backfill(
    rows: DataFrame,
    start: int,
    end: int,
    key: str = "player_name",
    period: str = "season",
    static: Sequence[str] = STATIC_ATTRS,
    emit_from: int | None = None,
) -> DataFrame:
    """Snapshots for every period from each entity's first appearance (or ``start``) to ``end``.

    History holds the periods from ``start`` to T, oldest first. Static
    columns are the all-time maxima. Tier, idle count and activity come from
    the last history element (NULL idle count and activity when empty).
    Exact repeated input rows count once.
    """
    in_range = F.col(period).between(start, end)
    per_entity = rows.groupBy(key).agg(
        F.min(period).alias("_first"),
        F.array_sort(F.collect_set(F.when(in_range, season_stats(period)))).alias("_hist"),
        *[F.max(a).alias(a) for a in static],
    )
    lo = F.greatest(F.col("_first"), F.lit(emit_from if emit_from is not None else start))
    expanded = per_entity.where(lo <= F.lit(end)).select(
        key, *static, "_hist", F.explode(F.sequence(lo, F.lit(end))).alias("current_season")
    )
    t = F.col("current_season")
    history = F.filter("_hist", lambda s: s["season"] <= t)
    return expanded.select(
        key,
        *static,
        history.alias("season_stats"),
        t.cast("int").alias("current_season"),
        *_tier_columns(history, t),
    )


def cumulative_snapshot(
    rows: DataFrame,
    as_of: int,
    key: str = "player_name",
    period: str = "season",
    static: Sequence[str] = STATIC_ATTRS,
    tiered: bool = False,
) -> DataFrame:
    """The step-rule snapshot for one period, straight from the rows.

    One row per entity first seen by ``as_of``: whole history up to
    ``as_of`` and the latest non-NULL static values. This is what repeated
    ``cumulate_step`` calls from an empty state produce.
    """
    upto = rows.where(F.col(period) <= F.lit(as_of))
    snap = upto.groupBy(key).agg(
        *[latest_value(a, period).alias(a) for a in static],
        F.array_sort(F.collect_set(season_stats(period))).alias("season_stats"),
    )
    cols = [key, *static, "season_stats", F.lit(as_of).cast("int").alias("current_season")]
    if tiered:
        cols += _tier_columns(F.col("season_stats"), F.lit(as_of))
    return snap.select(*cols)


def cumulate_step(
    prev: DataFrame,
    rows: DataFrame,
    as_of: int,
    key: str = "player_name",
    period: str = "season",
    static: Sequence[str] = STATIC_ATTRS,
    tiered: bool = False,
) -> DataFrame:
    """Advance snapshot ``prev`` (period ``as_of - 1``) by the rows of period ``as_of``.

    Static columns take today's value when not NULL, else yesterday's.
    Today's stats are appended; absent entities carry their history. With
    ``tiered`` the tier is recomputed when active and carried otherwise, and
    the idle count resets to 0 or grows by 1.
    """
    today = (
        rows.where(F.col(period) == F.lit(as_of))
        .select(key, *static, season_stats(period).alias("_today"))
        .dropDuplicates([key])
    )
    known = prev.select(
        key,
        *[F.col(a).alias(f"_p_{a}") for a in static],
        F.col("season_stats").alias("_p_hist"),
        *(
            [F.col("scoring_class").alias("_p_class"), F.col("years_since_last_season").alias("_p_idle")]
            if tiered
            else []
        ),
    )
    joined = known.join(today, key, "full_outer")
    present = F.col("_today").isNotNull()
    cols = [
        key,
        *[F.coalesce(F.col(a), F.col(f"_p_{a}")).alias(a) for a in static],
        F.when(present, concat_arrays(F.col("_p_hist"), F.array("_today"), HISTORY_TYPE))
        .otherwise(F.col("_p_hist"))
        .alias("season_stats"),
        F.lit(as_of).cast("int").alias("current_season"),
    ]
    if tiered:
        cols += [
            F.when(present, scoring_class(F.col("_today")["pts"]))
            .otherwise(F.col("_p_class"))
            .alias("scoring_class"),
            F.when(present, F.lit(0)).otherwise(F.col("_p_idle") + 1).cast("int")
            .alias("years_since_last_season"),
            present.alias("is_active"),
        ]
    return joined.select(*cols)


def history_unnest(snapshot: DataFrame, key: str = "player_name") -> DataFrame:
    """One row per entity and history element."""
    return snapshot.select(key, F.inline("season_stats"))


def history_growth_ratio(
    snapshots: DataFrame, key: str = "player_name", field: str = "pts"
) -> DataFrame:
    """Latest over first history value, a first value of 0 replaced by 1; descending, NULLs first."""
    last = last_element("season_stats")[field]
    first = first_element("season_stats")[field]
    return snapshots.select(
        key, "current_season", ratio_unit_guard(last, first).alias("ratio")
    ).orderBy(F.col("ratio").desc_nulls_first())


def period_spine(
    rows: DataFrame, start: int, end: int, key: str = "player_name", period: str = "season"
) -> DataFrame:
    """Every period from the entity's first appearance (or ``start``) to ``end``, with presence."""
    per_entity = rows.groupBy(key).agg(
        F.min(period).alias("_first"), F.collect_set(period).alias("_seen")
    )
    lo = F.greatest("_first", F.lit(start))
    return (
        per_entity.where(lo <= F.lit(end))
        .select(key, "_seen", F.explode(F.sequence(lo, F.lit(end))).alias(period))
        .select(key, F.col(period).cast("int").alias(period), F.array_contains("_seen", F.col(period)).alias("has_row"))
    )


def static_disagreement(
    rows: DataFrame,
    key: str = "player_name",
    period: str = "season",
    static: Sequence[str] = STATIC_ATTRS,
) -> DataFrame:
    """Entities and attributes whose latest non-NULL value differs from the all-time maximum."""
    per_entity = rows.groupBy(key).agg(
        *[latest_value(a, period).alias(f"_l_{a}") for a in static],
        *[F.max(a).alias(f"_m_{a}") for a in static],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(f"_l_{a}").cast("string").alias("latest_value"),
                F.col(f"_m_{a}").cast("string").alias("max_value"),
            )
            for a in static
        ]
    )
    return (
        per_entity.select(key, F.inline(pairs))
        .where(~F.col("latest_value").eqNullSafe(F.col("max_value")))
    )


def season_scoring(rows: DataFrame, key: str = "player_name", period: str = "season") -> DataFrame:
    """Each distinct entity-period with its points and scoring class."""
    return (
        rows.select(key, F.col(period).cast("int").alias(period), F.col("pts").cast("double").alias("pts"))
        .distinct()
        .withColumn("scoring_class", scoring_class("pts"))
    )
