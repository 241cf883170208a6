"""Chronological split: sizes, order, ties, NULL dates, partitioning."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidscope.operators.splitting import chronological_split, split_sizes


def _frame(spark, rows, parts=3):
    return spark.createDataFrame(rows, "row_id bigint, date date").repartition(parts)


def _brute(rows):
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or datetime.date.min, r[0]))
    n = len(order)
    c1, c2 = int(0.70 * n), int(0.85 * n)
    return {r[0]: ("train" if i < c1 else "valid" if i < c2 else "test") for i, r in enumerate(order)}


@pytest.mark.parametrize("n, sizes", [(20, (14, 3, 3)), (90, (62, 14, 14))])
def test_sizes(spark, n, sizes):
    base = datetime.date(2024, 1, 1)
    rows = [(i, base + datetime.timedelta(days=i % 7)) for i in range(n)]
    df, plan = chronological_split(_frame(spark, rows))
    got = {r.split: r.rows for r in split_sizes(df).collect()}
    assert (got["train"], got["valid"], got["test"]) == sizes
    assert tuple(plan.sizes.values()) == sizes


dates = st.one_of(st.none(), st.dates(min_value=datetime.date(2024, 1, 1), max_value=datetime.date(2024, 1, 10)))


@settings(max_examples=20, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_matches_brute_force_for_any_partitioning(spark, days, parts):
    rows = [(1000 + 7 * i, d) for i, d in enumerate(days)]
    df, _ = chronological_split(_frame(spark, rows, parts))
    got = {r.row_id: r.split for r in df.collect()}
    assert got == _brute(rows)


def test_a_boundary_date_can_straddle_two_splits(spark):
    day = datetime.date(2024, 3, 1)
    rows = [(i, day) for i in range(10)]
    df, _ = chronological_split(_frame(spark, rows))
    got = {r.row_id: r.split for r in df.collect()}
    assert [got[i] for i in range(10)] == ["train"] * 7 + ["valid"] + ["test"] * 2
