"""The graph that grows by seasons equals the one built from all rows at once."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tablewright.operators import graph as ops
from tablewright.plans import season_graph as jobs
from tablewright.sources import read_table


def graph(vertices, edges) -> dict:
    rows = [*vertices.drop("added_season", "changed_season").collect(), *edges.drop("added_season", "changed_season").collect()]
    return {tuple(v for k, v in r.asDict().items() if k != "properties"): json.loads(r["properties"]) for r in rows}


def built(spark, folder: str, season: int) -> dict:
    games, details = (read_table(spark, folder, name) for name in ("games", "game_details"))
    lines = details.join(games.where(F.col("season") > season).select("game_id").distinct(), "game_id", "left_anti")
    vertices = ops.game_vertices(games.where(F.col("season") <= season)).unionByName(ops.player_vertices(lines))
    return graph(vertices, ops.plays_in_edges(lines).unionByName(ops.player_pair_edges(lines)))


def stored(spark, store: str) -> dict:
    return graph(jobs.season_graph(spark, store, "vertices"), jobs.season_graph(spark, store, "edges"))


def kind(key: tuple) -> tuple[str, str]:
    return ("vertices", key[1]) if len(key) == 2 else ("edges", key[4])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_the_grown_graph_and_its_report_equal_full_builds(spark, request, store, folder):
    folder = request.getfixturevalue(folder)
    report = sorted(map(tuple, jobs.graph_season_append(spark, folder, 2022, store).collect()))
    before, after = built(spark, folder, 2021), built(spark, folder, 2022)
    assert stored(spark, store) == after
    kinds = sorted({kind(key) for key in after})
    assert report == [
        (*k, sum(kind(x) == k for x in after.keys() - before.keys()), sum(kind(x) == k and before[x] != after[x] for x in before), sum(kind(x) == k for x in after))
        for k in kinds
    ]
    assert sorted(map(tuple, jobs.graph_season_append(spark, folder, 2022, store).collect())) == report
    assert stored(spark, store) == after


def test_a_stopped_run_goes_on_and_a_late_store_catches_up(spark, sf0001, store, monkeypatch):
    jobs.graph_season_append(spark, sf0001, 2019, store)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for this test")

    monkeypatch.setattr(jobs, "append", stop)
    with pytest.raises(RuntimeError):
        jobs.graph_season_append(spark, sf0001, 2021, store)
    monkeypatch.undo()
    monkeypatch.setattr(ops, "grow", stop)
    with pytest.raises(RuntimeError):
        jobs.graph_season_append(spark, sf0001, 2021, store)
    monkeypatch.undo()
    jobs.graph_season_append(spark, sf0001, 2021, store)
    assert stored(spark, store) == built(spark, sf0001, 2021)


def test_only_rows_that_a_season_may_change_are_joined_with_it(spark, sf0001, store, monkeypatch):
    jobs.graph_season_append(spark, sf0001, 2021, store)
    pairs = jobs.season_graph(spark, store, "edges").where("object_type = 'player'").count()
    grow, joined = ops.grow, []

    def counted(held, *args):
        joined.append(held.count())
        return grow(held, *args)

    monkeypatch.setattr(ops, "grow", counted)
    jobs.graph_season_append(spark, sf0001, 2022, store)
    assert joined[-1] < pairs / 2
    assert stored(spark, store) == built(spark, sf0001, 2022)
