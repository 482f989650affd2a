"""Random small inputs against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import activity, growth, metrics

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2025, 1, 1)

visit = st.tuples(
    st.integers(1, 3),                      # user
    st.integers(0, 1),                      # day offset
    st.sampled_from(["/a", "/b", "/c", "/A"]),
    st.integers(0, 40),                     # second of the day (small range: ties happen)
)


def _states(days: list[int], end: int, literal: bool):
    out = {}
    first = min(days)
    for d in range(first, end + 1):
        before = [x for x in days if x < d]
        active = d in days
        g = d - max(before) if before else None
        if d == first:
            daily = weekly = "New"
        else:
            daily = ("Retained" if g == 1 else "Resurrected") if active else ("Churned" if g == 1 else "Stale")
            if literal:
                weekly = "Resurrected" if active and g > 7 else ("Retained" if g <= 8 else "Stale")
            elif active:
                weekly = "Retained" if g <= 7 else "Resurrected"
            else:
                weekly = "Retained" if g < 7 else ("Churned" if g == 7 else "Stale")
        out[d] = (daily, weekly)
    return out


@SETTINGS
@given(st.dictionaries(st.integers(1, 4), st.sets(st.integers(1, 25), min_size=1, max_size=8), max_size=4), st.booleans())
def test_growth_states_match_rules(spark, users, literal):
    rows = [(u, dt.date(2025, 1, d)) for u, ds in users.items() for d in ds]
    df = spark.createDataFrame(rows, "user_id bigint, active_date date")
    got = {
        (r.user_id, r.date.day): (r.daily_active_state, r.weekly_active_state)
        for r in growth.growth_backfill(df, dt.date(2025, 1, 25), literal=literal).collect()
    }
    want = {(u, d): s for u, ds in users.items() for d, s in _states(sorted(ds), 25, literal).items()}
    assert got == want


@SETTINGS
@given(st.dictionaries(st.integers(1, 4), st.sets(st.integers(1, 31), min_size=1, max_size=10), max_size=4))
def test_bitmask_matches_bits(spark, users):
    as_of, start = dt.date(2025, 1, 31), dt.date(2025, 1, 1)
    rows = [(u, sorted((dt.date(2025, 1, d) for d in ds), reverse=True)) for u, ds in users.items()]
    df = spark.createDataFrame(rows, "user_id bigint, dates_active array<date>")
    got = {r.user_id: r.mask for r in activity.activity_bitmask(df, as_of, start).collect()}
    want = {u: sum(1 << (31 - (31 - d)) for d in ds) for u, ds in users.items()}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 5)), max_size=30), st.integers(1, 5))
def test_metric_arrays_match_counts(spark, hits, through):
    data = [(u, dt.datetime(2025, 1, d, 12)) for u, d in hits]
    df = spark.createDataFrame(data, "user_id bigint, event_time timestamp_ntz")
    got = {r.user_id: r.metric_array for r in metrics.array_metric_backfill(df, dt.date(2025, 1, 1), through, "site_hits").collect()}
    want = {}
    for u, d in hits:
        if d <= through:
            want.setdefault(u, [0.0] * through)[d - 1] += 1.0
    assert got == want


@SETTINGS
@given(st.dictionaries(st.integers(1, 4), st.sets(st.integers(1, 25), min_size=1, max_size=8), max_size=4), st.booleans())
def test_state_counts_match_rules(spark, users, weekly):
    rows = [(u, dt.date(2025, 1, d)) for u, ds in users.items() for d in ds]
    df = spark.createDataFrame(rows, "user_id bigint, active_date date")
    start, end = dt.date(2025, 1, 1), dt.date(2025, 1, 25)
    got = {tuple(r[:2]): r[2] for r in growth.state_counts_from_activity(df, start, end, weekly=weekly).collect()}
    want: dict = {}
    for ds in users.values():
        for d, states in _states(sorted(ds), 25, False).items():
            key = (dt.date(2025, 1, d), states[1] if weekly else states[0])
            want[key] = want.get(key, 0) + 1
    assert got == want
