"""Loops that stop and go on, and steps that fail halfway, end in the table of one whole run."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import rows_of_spark
from tablewright.operators import activity, growth as growth_ops, scd
from tablewright.plans import growth, players, site_metrics, web_activity


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


LOOPS = {
    "date lists": (web_activity.users_cumulated_daily_loop, {"end": day(3)}, {"end": day(5)}),
    "growth states": (growth.growth_accounting_daily_loop, {"end": day(3)}, {"end": day(5)}),
    "site hits": (site_metrics.site_hits_daily_loop, {"through_day": 3}, {"through_day": 5}),
    "players": (players.players_season_loop, {"end": 1998}, {"end": 2000}),
    "player intervals": (players.players_scd_season_loop, {"start": 2016, "end": 2020}, {"start": 2016, "end": 2022}),
}


@pytest.mark.parametrize("name", LOOPS)
def test_a_loop_that_stops_early_ends_the_same(spark, sf0001, store, name):
    loop, first, whole = LOOPS[name]
    loop(spark, sf0001, **first, store=store)
    assert rows_of_spark(loop(spark, sf0001, **whole, store=store)) == rows_of_spark(loop(spark, sf0001, **whole))


@pytest.mark.parametrize(
    ("job", "module", "operator", "first", "last"),
    [
        (web_activity.users_cumulated_step, activity, "datelist_step", {"day": day(3)}, {"day": day(4)}),
        (growth.growth_accounting_step, growth_ops, "growth_step", {"day": day(3)}, {"day": day(4)}),
        (players.players_scd_incremental, scd, "scd2_incremental", {"as_of": 2019}, {"as_of": 2020}),
    ],
)
def test_a_failed_rerun_keeps_what_the_next_step_reads(spark, sf0001, store, monkeypatch, job, module, operator, first, last):
    kept = rows_of_spark(job(spark, sf0001, **first, store=store))
    step = getattr(module, operator)

    def failing(*args, **kwargs):
        found = step(*args, **kwargs)
        return found.selectExpr(*[f"if(rand() >= 0, raise_error('made up for this test'), {c}) {c}" if c == found.columns[0] else c for c in found.columns])

    monkeypatch.setattr(module, operator, failing)
    with pytest.raises(Exception, match="made up for this test"):
        job(spark, sf0001, **first, store=store)
    monkeypatch.undo()
    assert rows_of_spark(job(spark, sf0001, **last, store=store)) == rows_of_spark(job(spark, sf0001, **last))
    assert rows_of_spark(job(spark, sf0001, **first, store=store)) == kept


def test_a_shorter_backfill_leaves_later_days_to_the_loop(spark, sf0001, store):
    site_metrics.site_hits_array_step(spark, sf0001, 31, store=store)
    site_metrics.site_hits_array_backfill(spark, sf0001, through_day=5, store=store)
    looped = site_metrics.site_hits_daily_loop(spark, sf0001, through_day=8, store=store)
    assert rows_of_spark(looped) == rows_of_spark(site_metrics.site_hits_arrays(spark, sf0001, through_day=8))
