"""The stored site-hits table keeps every user, day and month, whatever the order of runs."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.plans import site_metrics as jobs

FEBRUARY = dt.date(2025, 2, 1)


def rows(df) -> list:
    return sorted((r["user_id"], list(r["metric_array"])) for r in df.select("user_id", "metric_array").collect())


def test_an_earlier_day_after_the_last_one_loses_nothing(spark, sf0001, store):
    whole = rows(jobs.site_hits_array_step(spark, sf0001, 31, store=store))
    assert rows(jobs.site_hits_array_step(spark, sf0001, 9, store=store)) == whole == rows(jobs.site_hits_arrays(spark, sf0001))


def test_a_loop_after_a_single_step_covers_the_days_before_it(spark, sf0001, store):
    jobs.site_hits_array_step(spark, sf0001, 4, store=store)
    assert rows(jobs.site_hits_daily_loop(spark, sf0001, through_day=5, store=store)) == rows(jobs.site_hits_arrays(spark, sf0001, through_day=5))


def test_months_share_a_table(spark, store, tmp_path):
    # page hits made up for this test
    hits = [(1, dt.datetime(2025, 1, 3)), (1, dt.datetime(2025, 2, 28)), (2, dt.datetime(2025, 3, 1))]
    spark.createDataFrame(hits, "user_id long, event_time timestamp_ntz").write.parquet(str(tmp_path / "web_events.parquet"))
    january = rows(jobs.site_hits_array_step(spark, str(tmp_path), 31, store=store))
    february = rows(jobs.site_hits_array_step(spark, str(tmp_path), month=FEBRUARY, store=store))
    assert february == [(1, [0.0] * 27 + [1.0])]
    assert january == [(1, [0.0, 0.0, 1.0] + [0.0] * 28)] == rows(jobs.site_hits_array_step(spark, str(tmp_path), 2, store=store))


def test_a_day_that_the_month_lacks_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.site_hits_arrays(spark, sf0001, FEBRUARY, 30)


def test_the_next_day_is_merged_once(spark, sf0001, store, monkeypatch):
    first = rows(jobs.site_hits_array_step(spark, sf0001, 1, store=store))
    monkeypatch.setattr(jobs, "merge_rows", None)  # the step itself carries all stored users
    second = rows(jobs.site_hits_array_step(spark, sf0001, 2, store=store))
    assert {user for user, _ in first} <= {user for user, _ in second}
    assert second == rows(jobs.site_hits_arrays(spark, sf0001, through_day=2))
