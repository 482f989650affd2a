"""Column helpers where Spark's defaults differ from what the models need."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tablewright import functions as tw


def test_concat_arrays_treats_null_as_empty(spark):
    df = spark.createDataFrame([([1, 2], None), (None, [3]), (None, None)], "a array<int>, b array<int>")
    got = [r[0] for r in df.select(tw.concat_arrays(F.col("a"), F.col("b"), "int")).collect()]
    assert got == [[1, 2], [3], []]


def test_first_and_last_element_of_empty_are_null(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([],), (None,)], "a array<int>")
    got = [(r[0], r[1]) for r in df.select(tw.first_element("a"), tw.last_element("a")).collect()]
    assert got == [(1, 3), (None, None), (None, None)]


def test_json_object_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, [3, 1])], "a int, b string, c array<int>")
    text = df.select(tw.json_object(a=F.col("a"), b=F.col("b"), c=F.col("c"))).first()[0]
    assert json.loads(text) == {"a": 1, "b": None, "c": [3, 1]}
    assert df.select(tw.json_text(F.lit(text), "b"), tw.json_text(F.lit(text), "a")).first() == (None, "1")


def test_sunday_is_day_zero(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 11),)], "d date")
    assert [r[0] for r in df.select(tw.sunday_dow("d")).collect()] == [0, 6]


def test_bits32_keeps_low_bits(spark):
    df = spark.createDataFrame([(0x80000001,), (0,), ((1 << 40) | 5,)], "m bigint")
    got = [r[0] for r in df.select(tw.bits32("m")).collect()]
    assert got == ["1" + "0" * 30 + "1", "0" * 32, "0" * 29 + "101"]
    assert df.select(tw.bit_at(F.lit(31))).first()[0] == 1 << 31


def test_ratio_guard_replaces_zero_with_one(spark):
    df = spark.createDataFrame([(3, 0), (3, 2), (3, None)], "a int, b int")
    got = [r[0] for r in df.select(tw.ratio_unit_guard(F.col("a"), F.col("b"))).collect()]
    assert got == [3.0, 1.5, None]


def test_has_token_is_case_sensitive_and_null_false(spark):
    df = spark.createDataFrame([("DNP - rest",), ("dnp",), (None,)], "c string")
    assert [r[0] for r in df.select(tw.has_token("c", "DNP")).collect()] == [True, False, False]


def test_referrer_rules_first_match_wins(spark):
    rules = tw.channel_rules(["site.example"])
    df = spark.createDataFrame([("https://site.example/?from=t.co",), ("https://t.co/x",)], "r string")
    assert [r[0] for r in df.select(tw.referrer_channel("r", rules)).collect()] == ["On Site", "Twitter"]
