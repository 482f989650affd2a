"""Loads that sort rows out, joins to intervals and the nightly refresh keep every row and survive a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same
from tablewright.plans import refresh


STEPS = ("users_cumulated_step", "growth_accounting_step", "site_hits_array_step", "overwrite_partitions")


def test_a_refresh_that_stops_after_any_table_ends_the_same(spark, sf0001, store, monkeypatch):
    refresh.activity_tables_daily_refresh(spark, sf0001, dt.date(2025, 1, 27), store=store)
    for day, step in enumerate(STEPS, 28):
        made = getattr(refresh, step)

        def stopping(*args, made=made, **kwargs):
            made(*args, **kwargs)
            raise RuntimeError("stopped for this test")

        monkeypatch.setattr(refresh, step, stopping)
        with pytest.raises(RuntimeError):
            refresh.activity_tables_daily_refresh(spark, sf0001, dt.date(2025, 1, day), store=store)
        monkeypatch.undo()
        refresh.activity_tables_daily_refresh(spark, sf0001, dt.date(2025, 1, day), store=store)
    assert_same(refresh.activity_tables_daily_refresh(spark, sf0001, store=store), sf0001, refresh.ACTIVITY_REPORT_SQL)
