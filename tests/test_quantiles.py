"""Exact rank selection and quantiles against a brute-force sort."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidscope.operators.quantiles import approx_quantiles, exact_quantiles, select_ranks


def _df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double").repartition(4)


@pytest.mark.parametrize("max_candidates, accuracy", [(200_000, 10_000), (50, 100), (7, 20)])
def test_quantiles_match_sorted_values(spark, max_candidates, accuracy):
    rng = random.Random(7)
    values = [round(rng.lognormvariate(0, 1.5), 2) for _ in range(3000)] + [0.0] * 1000 + [None] * 20
    df = _df(spark, values)
    got = exact_quantiles(df, {"v": F.col("v")}, [0.01, 0.5, 0.99], accuracy=accuracy, max_candidates=max_candidates)["v"]
    want = np.quantile(np.array([v for v in values if v is not None]), [0.01, 0.5, 0.99])
    assert got == pytest.approx(list(want), rel=1e-12)


def test_select_ranks_with_one_value_holding_a_third(spark):
    values = [5.0] * 400 + [float(i) for i in range(800)]
    df = _df(spark, values)
    ordered = sorted(values)
    ranks = [0, 399, 400, 600, 1199]
    got = select_ranks(df, [F.col("v")], [ranks], [len(values)], accuracy=50, max_candidates=10)[0]
    assert [got[r][0] for r in ranks] == [ordered[r] for r in ranks]
    assert got[600][1] == sum(1 for v in values if v < ordered[600])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_quantiles_property(spark, values):
    df = _df(spark, [float(v) for v in values])
    got = exact_quantiles(df, {"v": F.col("v")}, [0.01, 0.99], accuracy=10, max_candidates=5)["v"]
    assert got == pytest.approx(list(np.quantile(np.array(values, dtype=float), [0.01, 0.99])))


@pytest.mark.parametrize("n", [1, 2, 37, 500, 3000])
def test_approximate_quantiles_lie_close_to_the_exact_ones(spark, n):
    values = [float(i * i % 1009 + i) for i in range(n)]
    df = _df(spark, [*values, None, float("nan")]).withColumn("none", F.lit(None).cast("double"))
    got = approx_quantiles(df, {"v": F.col("v"), "none": F.col("none")}, [0.01, 0.99])
    low, high = np.quantile(values, [0.009, 0.011]), np.quantile(values, [0.989, 0.991])
    assert low[0] <= got["v"][0] <= low[1] and high[0] <= got["v"][1] <= high[1]
    assert got["none"] == [None, None]


def test_empty_column_gives_null_bounds(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert exact_quantiles(df, {"v": F.col("v")}, [0.01, 0.99])["v"] == [None, None]
