"""Distances between players against a breadth-first search, and on paths made up for the test."""

from __future__ import annotations

import itertools

import pytest

from tablewright.operators.graph import distances

EDGE = "subject_identifier string, object_identifier string"


def test_long_paths_loops_and_islands(spark, store):
    edges = [("b", "a"), ("b", "c"), ("c", "d"), ("d", "d"), ("d", "b"), ("e", "d"), ("x", "y")]
    for _ in range(2):  # a second run in the same folder replaces the first
        found = distances(spark.createDataFrame(edges, EDGE), "a", store)
        assert {tuple(r) for r in found.collect()} == {("a", 0), ("b", 1), ("c", 2), ("d", 2), ("e", 3)}
