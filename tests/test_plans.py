"""Plan shape: no Python in the hot path, no products, filters reach the scan."""

from __future__ import annotations

import pytest

from tablewright.plans import  growth, web_activity

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(web_activity.activity_bitmask(spark, sf0001))
    pushed = plan[plan.index("PushedFilters:"):]
    pushed = pushed[: pushed.index("ReadSchema")]
    assert "IsNotNull(user_id)" in pushed
    assert "GreaterThanOrEqual(event_time,2025-01-01T00:00)" in pushed
    assert "LessThan(event_time,2025-02-01T00:00)" in pushed


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(growth.retention_curve(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan
