"""Hand-worked cases of the column expressions and calendar columns."""

import datetime

import pytest
from pyspark.sql import functions as F

from bidscope.functions import add_calendar, add_season_flags, bucketize, clamp, coerce_numeric, round_half_even, safe_div
from bidscope.functions.expressions import floored_div


def test_round_half_even_matches_binary_rounding(spark):
    df = spark.createDataFrame([(0.545,), (0.575,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.55, 0.57, 1.01]


def test_safe_div_maps_undefined_to_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (None, 2.0), (3.0, None), (6.0, 3.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_div("n", "d")).collect()] == [0.0, 0.0, 0.0, 0.0, 2.0]


def test_floored_div_floors_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, -5.0), (2.0, 4.0), (None, 1.0)], "n double, d double")
    got = [r[0] for r in df.select(floored_div("n", "d")).collect()]
    assert got == [1e6, 2e6, 0.5, None]


def test_clamp_upper_bound_wins_and_nulls_propagate(spark):
    df = spark.createDataFrame([(5.0, 1.0, 3.0), (0.0, 3.0, 2.0), (2.0, None, 3.0), (None, 1.0, 2.0)], "x double, lo double, hi double")
    got = [r[0] for r in df.select(clamp("x", F.col("lo"), F.col("hi"))).collect()]
    assert got == [3.0, 2.0, None, None]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("abc",), (" 1.5 ",), ("NaN",), (None,), ("Infinity",)], "s string")
    got = [r[0] for r in df.select(coerce_numeric("s")).collect()]
    assert got[:4] == [0.0, 1.5, 0.0, 0.0]
    assert got[4] == float("inf")


def test_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(0.05,), (0.051,), (0.20,), (1.00,), (1.50,)], "x double")
    label, order = bucketize("x")
    rows = df.select(label.alias("b"), order.alias("o")).collect()
    assert [r.b for r in rows] == ["0–5%", "5–10%", "10–20%", "50%+", None]
    assert [r.o for r in rows] == [1, 2, 3, 6, None]


@pytest.mark.parametrize(
    "day, dow, weekend, flags",
    [
        (datetime.date(2024, 11, 30), 5, 1, {"sf_BlackFridayWeek"}),
        (datetime.date(2024, 4, 1), 0, 0, set()),
        (datetime.date(2024, 2, 4), 6, 1, {"sf_ValentineWindow"}),
    ],
)
def test_calendar(spark, day, dow, weekend, flags):
    df = add_season_flags(add_calendar(spark.createDataFrame([(day,)], "date date")))
    r = df.collect()[0]
    assert (r.dow, r.is_weekend, r.month) == (dow, weekend, day.month)
    assert {c for c in df.columns if c.startswith("sf_") and r[c] == 1} == flags


def test_null_date_gives_null_calendar_and_zero_flags(spark):
    df = add_season_flags(add_calendar(spark.createDataFrame([(None,)], "date date")))
    r = df.collect()[0]
    assert r.dow is None and r.month is None and r.is_weekend == 0
    assert all(r[c] == 0 for c in df.columns if c.startswith("sf_"))
