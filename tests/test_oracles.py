"""Each job against its relational statement in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tablewright.plans import  growth, players, site_metrics, web_activity

# Resumable loops run 27 to 31 dependent jobs each; checked on one data set.
LOOPS = [
    (web_activity.users_cumulated_daily_loop, web_activity.USERS_CUMULATED_SNAPSHOT_SQL),
    (growth.growth_accounting_daily_loop, growth.GROWTH_SNAPSHOTS_SQL),
    (site_metrics.site_hits_daily_loop, site_metrics.SITE_HITS_ARRAY_SQL),
    (players.players_season_loop, players.PLAYERS_SEASON_LOOP_SQL),
    (players.players_scd_season_loop, players.PLAYERS_SCD_INCREMENTAL_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", LOOPS, ids=_id)
def test_loops_match_sql(spark, sf0001, case):
    job, sql = case
    assert_same(job(spark, sf0001), sf0001, sql)
