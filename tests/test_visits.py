"""Sessions, first visits and months on page hits made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from oracle import rows_of_spark
from tablewright.functions import SOCIAL_RULES, channel_rules
from tablewright.operators.activity import active_user_counts
from tablewright.operators.metrics import monthly_metrics
from tablewright.operators.sessions import attributed_hits, first_visit_conversion, page_flow, user_sessions
from tablewright.plans import site_metrics

SCHEMA = "user_id long, event_time timestamp_ntz, url string, referrer string"
RULES = channel_rules(["own.example"], SOCIAL_RULES)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-01-{text}")


def sessions(spark, hits, **settings) -> list[tuple]:
    found = user_sessions(spark.createDataFrame(hits, SCHEMA), RULES, **settings)
    return sorted((r["session_start"], r["session_end"], r["n_hits"], r["n_pages"], r["entry_url"], r["exit_url"], r["channel"]) for r in found.collect())


def test_a_pause_as_long_as_the_gap_keeps_the_session(spark):
    hits = [(1, at("03 10:00:00"), "/a", None), (1, at("03 10:30:00"), "/b", None), (1, at("03 11:00:00.000001"), "/a", None)]
    assert [s[:4] for s in sessions(spark, hits)] == [(at("03 10:00:00"), at("03 10:30:00"), 2, 2), (at("03 11:00:00.000001"), at("03 11:00:00.000001"), 1, 1)]
    assert len(sessions(spark, hits, gap=dt.timedelta(minutes=31))) == 1


def test_sessions_cross_midnight_and_many_slices(spark):
    start = at("03 22:00:00")
    hits = [(1, start + dt.timedelta(minutes=20 * i), f"/{i % 4}", None) for i in range(20)]
    assert sessions(spark, hits[::-1]) == [(start, start + dt.timedelta(minutes=380), 20, 4, "/0", "/3", "Direct")]


def test_least_names_count_among_equal_times(spark):
    same = at("03 10:00:00")
    hits = [(1, same, "/b", "https://own.example/x"), (1, same, "/a", "https://t.co/y"), (1, same, "/a", "https://t.co/y"), (None, same, "/c", None)]
    assert sessions(spark, hits) == [(same, same, 3, 2, "/a", "/a", "On Site")]
    assert sessions(spark, hits[3:]) == []


def test_conversion_counts_first_visits_and_users_who_never_sign_up(spark):
    hits = [
        (1, at("03 10:00:00"), "/signup", "https://t.co/y"), (1, at("03 10:00:00"), "/", None), (1, at("05 10:00:00"), "/signup", None),
        (2, at("03 10:00:00"), "/", None), (2, at("03 10:00:02"), "/signup", None), (2, at("03 10:00:02"), "/signup", None),
        (3, at("03 23:59:59"), "/signup?x", None), (None, at("03 10:00:00"), "/signup", None),
    ]
    assert rows_of_spark(first_visit_conversion(spark.createDataFrame(hits, SCHEMA), RULES)) == [(dt.date(2025, 1, 3), "Direct", 3, 2, 0.666667, 1e6)]


def test_months_have_their_own_lengths_and_reload_alone(spark, store, tmp_path):
    def folder(name: str, hits: list[tuple]) -> str:
        spark.createDataFrame(hits, SCHEMA).write.parquet(str(tmp_path / name / "web_events.parquet"))
        return str(tmp_path / name)

    january, february = (1, dt.datetime(2025, 1, 31), "/login", None), (1, dt.datetime(2025, 2, 28), "/", None)
    found = site_metrics.user_metrics_all_months(spark, folder("old", [january, february, february]), store=store)
    sizes = {(r["month_start"].month, r["metric_name"]): (len(r["metric_array"]), r["metric_array"][-1]) for r in found.collect()}
    assert sizes == {(1, "site_hits"): (31, 1.0), (1, "login_visits"): (31, 1.0), (2, "site_hits"): (28, 2.0)}
    corrected = folder("new", [february])
    reloaded = site_metrics.user_metrics_all_months(spark, corrected, [dt.date(2025, 2, 1)], store)
    assert {(r["month_start"].month, r["metric_name"]): r["metric_array"][-1] for r in reloaded.collect()} == {(1, "site_hits"): 1.0, (1, "login_visits"): 1.0, (2, "site_hits"): 1.0}
    emptied = site_metrics.user_metrics_all_months(spark, corrected, [dt.date(2025, 1, 1)], store)
    assert [r["month_start"].month for r in emptied.collect()] == [2]


def test_all_months_hold_the_single_month(spark, sf001):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    whole = monthly_metrics(events, ()).where("month_start = '2025-01-01'")
    assert rows_of_spark(whole.select("user_id", "metric_array")) == rows_of_spark(site_metrics.site_hits_arrays(spark, sf001).select("user_id", "metric_array"))


def test_counts_that_start_late_know_earlier_activity(spark):
    active = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "user_id long, active_date date")
    counts = active_user_counts(active, dt.date(2025, 1, 4), dt.date(2025, 1, 10)).orderBy("date").collect()
    assert [(r["daily_active"], r["weekly_active"], r["monthly_active"]) for r in counts] == [(0, 1, 1)] * 4 + [(0, 0, 1)] * 3


def steps_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_deal_hits_twice_and_join_nothing(spark):
    plan = steps_of(user_sessions(spark.createDataFrame([(1, at("03 10:00:00"), "/a", None)], SCHEMA), RULES))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan


def test_repeated_hits_are_one_view_and_need_no_table_of_all_views(spark):
    same = at("03 10:00:00")
    hits = [(1, same, "/b", None), (1, same, "/a", None), (1, same, "/b", None), (1, at("03 10:00:01"), "/b", None), (1, same, "/a", None)]
    flow = page_flow(spark.createDataFrame(hits, SCHEMA))
    assert sorted((r["from_url"] or "", r["to_url"] or "", r["n_steps"]) for r in flow.collect()) == [("", "/a", 1), ("/a", "/b", 1), ("/b", "", 1), ("/b", "/b", 1)]
    assert "keys=[user_id#" not in "".join(line for line in steps_of(flow).splitlines() if "HashAggregate" in line and "SortAggregate" not in line)


def test_logged_out_hits_find_their_user_in_two_readings(spark, tmp_path):
    hits = [
        (None, 1, at("03 09:00:00")), (7, 1, at("03 10:00:00")), (5, 1, at("03 10:00:00")), (5, 1, at("03 10:00:00")), (None, 1, at("03 10:00:00")), (8, 1, at("03 10:30:00")),
        (None, 1, at("04 10:00:00")), (None, 2, at("03 10:00:00")), (9, None, at("03 10:00:00")), (None, None, at("03 10:00:00")), (None, None, at("03 10:00:00")), (None, None, None),
    ]
    spark.createDataFrame(hits, "user_id long, device_id long, event_time timestamp_ntz").write.parquet(str(tmp_path / "hits"))
    found = attributed_hits(spark.read.parquet(str(tmp_path / "hits")))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    users = [5, 7, 5, 5, 5, 8, 8, None, 9, None, None, None]
    assert sorted(map(str, found.collect())) == sorted(str(Row(user_id=u, device_id=d, event_time=t, assigned_user_id=a)) for (u, d, t), a in zip(hits, users, strict=True))
