"""Small hand-worked cases, including the odd rows the real tables rarely show."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablewright.functions import channel_rules, minutes_played, scoring_class
from tablewright.operators import activity, cumulative, graph, growth, metrics, scd

D = dt.date


def _seasons(spark, rows):
    return spark.createDataFrame(
        [
            (name, season, 10, float(pts), 1.0, 1.0, None, None, None, None, None, None)
            for name, season, pts in rows
        ],
        "player_name string, season int, gp int, pts float, reb float, ast float, "
        "height string, college string, country string, draft_year string, "
        "draft_round string, draft_number string",
    )


SEASON_ROWS = [("A", 2000, 20), ("A", 2001, 21), ("A", 2003, 10), ("B", 2000, 0), ("B", 2001, 8), ("C", 2003, 15)]


def test_scoring_class_bounds_are_strict(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (15.0,), (10.0,), (10.5,), (None,)], "pts double")
    got = [r[0] for r in df.select(scoring_class("pts")).collect()]
    assert got == ["good", "star", "average", "bad", "average", "bad"]


def test_tiered_backfill_table(spark):
    snaps = cumulative.cumulate_backfill(_seasons(spark, SEASON_ROWS), 2000, 2003)
    got = {
        (r.player_name, r.current_season): (r.scoring_class, r.years_since_last_season)
        for r in snaps.collect()
    }
    assert got[("A", 2000)] == ("good", 0)
    assert got[("A", 2001)] == ("star", 0)
    assert got[("A", 2002)] == ("star", 1)
    assert got[("A", 2003)] == ("bad", 0)
    assert got[("B", 2003)] == ("bad", 2)
    assert got[("C", 2003)] == ("average", 0)
    assert ("C", 2002) not in got
    hist = {r.player_name: [s.season for s in r.season_stats] for r in snaps.where("current_season = 2003").collect()}
    assert hist == {"A": [2000, 2001, 2003], "B": [2000, 2001], "C": [2003]}


def test_growth_ratio_zero_first_becomes_one(spark):
    snaps = cumulative.cumulate_backfill(_seasons(spark, SEASON_ROWS), 2000, 2003)
    got = {
        r.player_name: r.ratio
        for r in cumulative.history_growth_ratio(snaps).where("current_season = 2003").collect()
    }
    assert got == {"A": 0.5, "B": 8.0, "C": 1.0}


def test_tiered_steps_equal_snapshot(spark):
    rows = _seasons(spark, SEASON_ROWS)
    state = spark.createDataFrame([], cumulative.cumulative_snapshot(rows, 1999, tiered=True).schema)
    for season in range(2000, 2004):
        state = cumulative.cumulate_step(state, rows, season, tiered=True)
    direct = cumulative.cumulative_snapshot(rows, 2003, tiered=True)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, direct.collect()))


def test_scd_intervals_fixed_and_literal(spark):
    snaps = cumulative.cumulate_backfill(_seasons(spark, SEASON_ROWS), 2000, 2003)
    fixed = scd.scd2_backfill(snaps, 2003)
    assert fixed.count() == 7
    b = sorted((r.start_season, r.end_season) for r in fixed.where("player_name = 'B'").collect())
    assert b == [(2000, 2001), (2002, 2003)]
    assert scd.scd2_backfill_literal(snaps, 2003).count() == 9
    prev = scd.scd2_backfill(snaps, 2002)
    inc = scd.scd2_incremental(prev, snaps.where("current_season = 2003"), 2003)
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, fixed.collect()))
    lit = scd.scd2_incremental_literal(prev, snaps.where("current_season = 2003"), 2003)
    assert lit.count() == 9
    assert lit.where("player_name = 'C'").count() == 3


def test_scd_change_to_null_is_a_change(spark):
    snaps = spark.createDataFrame(
        [("P", 2000, "good", True), ("P", 2001, None, True), ("P", 2002, None, True)],
        "player_name string, current_season int, scoring_class string, is_active boolean",
    )
    streaks = {r.current_season: (r.changed, r.streak) for r in scd.scd2_streaks(snaps).collect()}
    assert streaks == {2000: (0, 0), 2001: (1, 1), 2002: (0, 1)}


def _details(spark, rows):
    """Box-score lines ``(game, player, team abbreviation, points)``; one team id for all."""
    return spark.createDataFrame(
        [(g, p, 1, team, pts) for g, p, team, pts in rows],
        "game_id bigint, player_id bigint, team_id bigint, team_abbreviation string, pts int",
    )


def test_pair_edges_worked_case(spark):
    rows = [(1, 1, "X", 10), (1, 1, "X", 10), (1, 2, "X", 5), (1, 3, "Y", None), (2, 1, "X", 7), (2, 2, "Y", 3)]
    details = _details(spark, rows).withColumn("start_position", F.lit(None).cast("string"))
    edges = graph.player_pair_edges(details)
    got = {
        (r.subject_identifier, r.object_identifier, r.edge_type): r.properties
        for r in edges.collect()
    }
    assert set(got) == {("2", "1", "shares_team"), ("2", "1", "plays_against"), ("3", "1", "plays_against"), ("3", "2", "plays_against")}
    assert '"subject_points":null' in got[("3", "2", "plays_against")]
    assert graph.plays_in_edges(details).count() == 5
    player1 = [r.properties for r in graph.player_vertices(details.withColumn("player_name", F.lit("n"))).collect() if r.identifier == "1"][0]
    assert '"number_of_games":3' in player1 and '"total_points":27' in player1

def test_pair_edges_keep_repeats_and_missing_values_apart(spark):
    rows = [(1, 20, "A", 5), (1, 20, "A", 5), (1, 10, "A", None), (1, None, "A", 3), (2, 20, None, 7), (2, 10, None, 1), (None, 20, "A", 1), (None, 10, "A", 1)]
    details = spark.createDataFrame(rows, "game_id long, player_id long, team_abbreviation string, pts int")
    edges = graph.player_pair_edges(details).select("subject_identifier", "object_identifier", "edge_type", "properties")
    assert sorted(map(tuple, edges.collect())) == [
        ("20", "10", "plays_against", '{"num_games":1,"subject_points":7,"object_points":1}'),
        ("20", "10", "shares_team", '{"num_games":1,"subject_points":5,"object_points":null}'),
    ]


def test_minutes_parsing(spark):
    # Malformed minute strings made up for the test.
    df = spark.createDataFrame([("12:30",), ("34",), ("",), ("-",), ("34:",), ("12.5",), (None,)], "m string")
    fixed = [r[0] for r in df.select(minutes_played("m")).collect()]
    literal = [r[0] for r in df.select(minutes_played("m", literal=True)).collect()]
    assert fixed == [12.5, 34.0, None, None, None, None, None]
    assert literal == [42.0, 34.0, None, None, None, None, None]


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, dates_active array<date>")


def test_bitmask_worked_cases(spark):
    as_of, start = D(2023, 1, 31), D(2023, 1, 1)
    snap = _snapshot(spark, [(1, [D(2023, 1, 31), D(2023, 1, 30), D(2023, 1, 1)]), (2, [D(2023, 1, 24)]), (3, [D(2023, 1, 31)])])
    masks = {r.user_id: r.mask for r in activity.activity_bitmask(snap, as_of, start).collect()}
    assert masks == {1: 0xC0000002, 2: 0x01000000, 3: 0x80000000}
    flags = {r.user_id: (r.dim_is_monthly_active, r.dim_is_weekly_active) for r in activity.activity_flags(activity.activity_bitmask(snap, as_of, start)).collect()}
    assert flags == {1: (True, True), 2: (True, False), 3: (True, True)}
    lit = activity.activity_bitmask_literal(snap, as_of, start)
    lmasks = {r.user_id: r.mask for r in lit.collect()}
    assert lmasks == {1: 0, 2: 0x02000000, 3: 0}
    lflags = {r.user_id: (r.dim_is_monthly_active, r.dim_is_weekly_active) for r in activity.activity_flags(lit).collect()}
    assert lflags == {1: (False, False), 2: (True, True), 3: (False, False)}
    bits = {r.user_id: r.bits for r in activity.activity_bitmask(snap, as_of, start).collect()}
    assert bits[1] == "11000000000000000000000000000010"


def _hits(spark, rows):
    return spark.createDataFrame(
        [(u, dt.datetime(2023, 1, d, 10, i)) for i, (u, d) in enumerate(rows)],
        "user_id bigint, event_time timestamp_ntz",
    )


def test_metric_arrays_worked_case(spark):
    month = D(2023, 1, 1)
    events = _hits(spark, [(1, 1), (1, 1), (1, 3), (2, 3), (2, 3), (2, 3), (2, 3), (None, 2)])
    arrays = {r.user_id: r.metric_array for r in metrics.array_metric_backfill(events, month, 3, "site_hits").collect()}
    assert arrays == {1: [2.0, 0.0, 1.0], 2: [0.0, 0.0, 4.0]}
    state = spark.createDataFrame([], "user_id bigint, month_start date, metric_name string, metric_array array<double>")
    for day in (1, 2, 3, 3):
        state = metrics.array_metric_step(state, events, month, day, "site_hits")
    assert {r.user_id: r.metric_array for r in state.collect()} == arrays
    summed = metrics.array_metric_sum(metrics.array_metric_backfill(events, month, 3, "site_hits"))
    assert summed.collect()[0].summed_array == [2.0, 0.0, 5.0]


def test_growth_states_worked_case(spark):
    active = spark.createDataFrame(
        [(1, D(2025, 1, d)) for d in (1, 2, 12)], "user_id bigint, active_date date"
    )
    snaps = {r.date.day: (r.daily_active_state, r.weekly_active_state) for r in growth.growth_backfill(active, D(2025, 1, 12)).collect()}
    lit = {r.date.day: r.weekly_active_state for r in growth.growth_backfill(active, D(2025, 1, 12), literal=True).collect()}
    expected = {1: ("New", "New"), 2: ("Retained", "Retained"), 3: ("Churned", "Retained"),
                9: ("Stale", "Churned"), 10: ("Stale", "Stale"), 11: ("Stale", "Stale"),
                12: ("Resurrected", "Resurrected")}
    for day in range(4, 9):
        expected[day] = ("Stale", "Retained")
    assert snaps == expected
    assert [lit[d] for d in range(1, 13)] == ["New"] + ["Retained"] * 9 + ["Stale", "Resurrected"]


def test_first_per_key_uses_the_ordering(spark):
    from tablewright.operators.dedup import drop_copies, first_per_key

    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")], "k int, tie int, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["tie"]).collect())
    assert got == [(1, 1, "a"), (2, 5, "x")]
    assert drop_copies(df.where("k = 2"), ["k"]).count() == 1
    try:
        first_per_key(df, ["k"], [])
    except ValueError:
        pass
    else:
        raise AssertionError("an empty ordering must be rejected")
