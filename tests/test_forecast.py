"""Return forecasts: what they may use, and how good they are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators.forecast import return_forecast
from tablewright.plans import growth

DAY = growth.FORECAST_DAY
SCHEMA = "user_id long, active_date date"


def on(*days: int) -> list[dt.date]:
    return [dt.date(2025, 1, d) for d in days]


def test_forecast_beats_the_average(spark, sf001):
    active = F.col("was_active").cast("double")
    rows, error, share = growth.user_return_forecast(spark, sf001).agg(F.count("p_return"), F.avg((F.col("p_return") - active) ** 2), F.avg(active)).first()
    assert rows > 500
    assert error <= 0.85 * share * (1 - share)


def test_later_activity_changes_no_forecast(spark):
    hits = [(u, d) for u in range(40) for d in on(*range(1 + u % 5, 25, 1 + u % 7))]  # habits made up for the test
    known = spark.createDataFrame(hits, SCHEMA)
    later = known.union(spark.createDataFrame([(u, d) for u in range(0, 60, 3) for d in on(25, 30)], SCHEMA))
    before, after = ({r["user_id"]: r for r in return_forecast(df, DAY).collect()} for df in (known, later))
    assert before.keys() == after.keys() == set(range(40))
    assert all(before[u]["p_return"] == pytest.approx(after[u]["p_return"], abs=1e-9) for u in before)
    assert {u for u in after if after[u]["was_active"]} == set(range(0, 40, 3))
    assert not any(r["was_active"] for r in before.values())


@pytest.mark.parametrize(("hits", "chance"), [([(1, d) for d in on(23, 24, 24)], 0.5), ([(1, d) for d in on(2, 20)], 2 / 3), ([(1, d) for d in on(2, 17)], 1 / 3)])
def test_users_who_all_did_the_same(spark, hits, chance):
    assert [tuple(r) for r in return_forecast(spark.createDataFrame(hits, SCHEMA), DAY).collect()] == [(1, pytest.approx(chance), False)]


def test_no_activity_gives_no_rows(spark):
    assert return_forecast(spark.createDataFrame([], SCHEMA), DAY).collect() == []
