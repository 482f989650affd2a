"""Laws the jobs must satisfy on the real tables: steps equal backfills, identities hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablewright.operators import activity, growth, metrics, quality
from tablewright.plans import common, growth as growth_plans, players, site_metrics, web_activity
from tablewright.sources import read_table, upsert, write_partition

START = common.MONTH_START


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _active(spark, folder, end=common.MONTH_END):
    return common.web_activity(spark, folder, START, end)


def test_growth_step_equals_backfill(spark, sf0001):
    active = _active(spark, sf0001)
    backfill = growth.growth_backfill(active, common.MONTH_END)
    for day in (dt.date(2025, 1, 2), dt.date(2025, 1, 15), dt.date(2025, 1, 31)):
        prev = backfill.where(F.col("date") == day - dt.timedelta(days=1))
        step = growth.growth_step(prev, active, day)
        assert _rows(step) == _rows(backfill.where(F.col("date") == day))


def test_growth_accounting_identity(spark, sf001):
    snaps = growth.growth_backfill(_active(spark, sf001), common.MONTH_END)
    active_states = ("New", "Retained", "Resurrected")
    for state in ("daily_active_state", "weekly_active_state"):
        counts = {(r.date, r[state]): r.n_users for r in growth.state_counts(snaps, state).collect()}
        assert counts
        for day in common.days(dt.date(2025, 1, 2), common.MONTH_END):
            prev = day - dt.timedelta(days=1)
            active_now = sum(counts.get((day, s), 0) for s in active_states)
            active_before = sum(counts.get((prev, s), 0) for s in active_states)
            delta = (
                counts.get((day, "New"), 0)
                + counts.get((day, "Resurrected"), 0)
                - counts.get((day, "Churned"), 0)
            )
            assert active_now == active_before + delta, (state, day)


def test_datelist_step_equals_backfill(spark, sf0001):
    active = _active(spark, sf0001)
    backfill = activity.datelist_backfill(active, common.MONTH_END)
    day = dt.date(2025, 1, 20)
    step = activity.datelist_step(backfill.where(F.col("date") == day - dt.timedelta(days=1)), active, day)
    assert _rows(step) == _rows(backfill.where(F.col("date") == day))


def test_mask_bits_count_active_days(spark, sf001):
    active = _active(spark, sf001)
    snap = activity.datelist_snapshot(active, common.MONTH_END)
    masks = activity.activity_bitmask(snap, common.MONTH_END, START)
    checked = masks.join(snap, "user_id").where(
        F.bit_count("mask") != F.size(F.filter("dates_active", lambda d: d >= F.date_sub(F.lit(common.MONTH_END), 31)))
    )
    assert checked.count() == 0


def test_metric_arrays_sum_to_hits(spark, sf001):
    events = read_table(spark, sf001, "web_events")
    arrays = metrics.array_metric_backfill(events, START, 31, "site_hits")
    total = arrays.select(F.sum(F.aggregate("metric_array", F.lit(0.0), lambda a, x: a + x))).first()[0]
    hits = events.where(F.col("user_id").isNotNull() & (F.to_date("event_time") >= F.lit(START))).count()
    assert total == hits


def test_metric_step_equals_backfill(spark, sf0001):
    events = read_table(spark, sf0001, "web_events")
    prev = metrics.array_metric_backfill(events, START, 9, "site_hits")
    step = metrics.array_metric_step(prev, events, START, 10, "site_hits")
    assert _rows(step) == _rows(metrics.array_metric_backfill(events, START, 10, "site_hits"))


def test_history_unnest_round_trip(spark, sf001):
    got = players.players_history_unnest(spark, sf001)
    source = players.player_seasons(spark, sf001).select(
        "player_name", "season", "gp", F.col("pts").cast("double"), F.col("reb").cast("double"), F.col("ast").cast("double")
    ).distinct()
    assert _rows(got) == _rows(source)


def test_scd_intervals_do_not_overlap(spark, sf001):
    intervals = players.players_scd_backfill(spark, sf001)
    a, b = intervals.alias("a"), intervals.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.player_name") == F.col("b.player_name"))
        & (F.col("a.start_season") < F.col("b.start_season"))
        & (F.col("b.start_season") <= F.col("a.end_season")),
    )
    assert overlaps.count() == 0
    covered = intervals.select(F.sum(F.col("end_season") - F.col("start_season") + 1)).first()[0]
    assert covered == players.player_snapshots(spark, sf001, 1996, 2021).count()


def test_partition_rerun_is_idempotent(spark, sf0001, store):
    first = _rows(web_activity.users_cumulated_step(spark, sf0001, store=store))
    again = _rows(web_activity.users_cumulated_step(spark, sf0001, store=store))
    assert first == again


def test_upsert_rerun_changes_nothing(spark, sf0001, store):
    site_metrics.site_hits_array_step(spark, sf0001, day=5, store=store)
    once = _rows(site_metrics.site_hits_array_step(spark, sf0001, day=6, store=store))
    twice = _rows(site_metrics.site_hits_array_step(spark, sf0001, day=6, store=store))
    assert once == twice == _rows(site_metrics.site_hits_arrays(spark, sf0001, through_day=6))


def test_upsert_inserts_and_replaces(spark, store):
    schema = "k int, p int, v string"
    from pyspark.sql.types import StructType

    st = StructType.fromDDL(schema)
    base = spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], schema)
    write_partition(base, store, "p", 0)
    current = spark.read.schema(st).parquet(store).select("k", "p", "v")
    upsert(spark.createDataFrame([(2, 0, "B"), (3, 0, "c")], schema), store, ["k", "p"], ["p"], st, current)
    got = sorted(tuple(r) for r in spark.read.schema(st).parquet(store).select("k", "p", "v").collect())
    assert got == [(1, 0, "a"), (2, 0, "B"), (3, 0, "c")]


def test_loop_resumes_after_stop(spark, sf0001, store):
    web_activity.users_cumulated_daily_loop(spark, sf0001, end=dt.date(2025, 1, 10), store=store)
    resumed = web_activity.users_cumulated_daily_loop(spark, sf0001, store=store)
    assert _rows(resumed) == _rows(activity.datelist_backfill(_active(spark, sf0001), common.MONTH_END))


def test_growth_loop_resumes_after_stop(spark, sf0001, store):
    growth_plans.growth_accounting_daily_loop(spark, sf0001, end=dt.date(2025, 1, 5), store=store)
    resumed = growth_plans.growth_accounting_daily_loop(spark, sf0001, store=store)
    assert _rows(resumed) == _rows(growth.growth_backfill(_active(spark, sf0001), common.MONTH_END))


def test_key_checks_report_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    summary = quality.key_summary(df, ["k"], "t").first()
    assert (summary.n_rows, summary.null_key_rows, summary.repeated_keys, summary.surplus_rows, summary.differing_keys) == (5, 1, 2, 2, 1)


def test_identity_gap_is_zero(spark, sf001):
    gaps = growth_plans.growth_accounting_identity(spark, sf001)
    assert gaps.count() == 31
    assert gaps.where("gap != 0").count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r.date: r.approx_users for r in web_activity.daily_distinct_users_approx(spark, sf001).collect()}
    events = read_table(spark, sf001, "web_events")
    exact = {
        r.date: r.n
        for r in events.groupBy(F.to_date("event_time").alias("date"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_step_rerun_replaces_only_its_partition(spark, sf0001, store):
    players.players_cumulate_tiered_step(spark, sf0001, season=2021, store=store)
    first = _rows(players.players_cumulate_tiered_step(spark, sf0001, season=2022, store=store))
    before_2021 = spark.read.parquet(store).where("current_season = 2021").count()
    again = _rows(players.players_cumulate_tiered_step(spark, sf0001, season=2022, store=store))
    assert first == again
    assert spark.read.parquet(store).where("current_season = 2021").count() == before_2021


def test_retention_from_activity_equals_snapshot_curve(spark, odd):
    active = _active(spark, odd)
    snaps = growth.growth_backfill(active, common.MONTH_END)
    for window, state in ((1, "daily_active_state"), (7, "weekly_active_state")):
        direct = growth.retention_from_activity(active, START, common.MONTH_END, window_days=window)
        assert _rows(direct) == _rows(growth.retention_by_state(snaps, state))


def test_state_counts_from_activity_equal_snapshot_counts(spark, odd):
    active = _active(spark, odd)
    snaps = growth.growth_backfill(active, common.MONTH_END)
    for weekly, state in ((False, "daily_active_state"), (True, "weekly_active_state")):
        direct = growth.state_counts_from_activity(active, START, common.MONTH_END, weekly=weekly)
        assert _rows(direct) == _rows(growth.state_counts(snaps, state))
