"""Analyses over time: bids, elasticity, active ads, drift and the latest export figures."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidscope.operators import drift, elasticity, uncertainty, unusual
from bidscope.plans import queries, reference_sql
from bidscope.plans.workspace import Workspace
from bidscope.sources import exports
from tests.compare import close
from tests.test_oracle import _duck


def test_silent_segment_is_unusual(spark):
    start = datetime.date(2025, 1, 1)
    day = lambda segment, i, cost: (segment, "c", "d", start + datetime.timedelta(i), cost, 0.0, 0)
    rows = [day("A", i, 10.0 + i % 5) for i in range(80)] + [day("B", i, 1.0) for i in range(90)]
    found = unusual.unusual_days(spark.createDataFrame(rows, "market string, channel string, device string, date date, cost double, revenue double, conversions long"))
    got = {(r.market, (r.date - start).days, r.measure) for r in found.collect()}
    assert got == {("A", i, "cost") for i in range(80, 90)}


def test_active_ads_are_nearly_exact(spark, small_folder):
    want = {(m, d): n for m, d, n in _duck(small_folder).execute(reference_sql.ACTIVE_ADS_SQL).fetchall()}
    got = {(r.market, r.date): r.active_ads for r in queries.active_ads_28_days(spark, small_folder).collect()}
    assert got.keys() == want.keys()
    off = [abs(got[k] - n) / n for k, n in want.items() if abs(got[k] - n) > 1]
    assert max(off, default=0) <= 0.1 and sum(o > 0.04 for o in off) <= 0.05 * len(want)


def test_lift_interval_agrees_with_drawing_rows(spark):
    rng = np.random.default_rng(2)
    actual = rng.lognormal(3, 1.2, 1_500)
    projected = actual * rng.uniform(0.8, 1.5, 1_500)
    rows = [(i, "AB"[i % 5 == 0], float(p), float(a)) for i, (p, a) in enumerate(zip(projected, actual))]
    table = spark.createDataFrame([*rows, (9_999, "C", 3.0, 2.0)], "row_id long, market string, rev_pred double, revenue double")
    got = {r.market: r for r in uncertainty.lift_interval(table.repartition(5)).collect()}
    assert got["C"].rows == 1 and close(got["C"].lift_pct, 50.0) and close(got[None].rows, 1_501)
    own = np.array([r[2:] for r in rows if r[1] == "A"])
    drawn = np.array([own[rng.integers(0, len(own), len(own))].sum(axis=0) for _ in range(4_000)])
    lifts = 100 * (drawn[:, 0] / drawn[:, 1] - 1)
    assert np.quantile(lifts, 0.01) <= got["A"].lower <= np.quantile(lifts, 0.04)
    assert np.quantile(lifts, 0.96) <= got["A"].upper <= np.quantile(lifts, 0.99)
    again = {r.market: r for r in uncertainty.lift_interval(table.repartition(2)).collect()}
    assert all(close(again[m].lower, r.lower) and close(again[m].upper, r.upper) for m, r in got.items())


def test_drift_equals_a_plain_version(spark, small_folder):
    features = Workspace(spark, small_folder).features
    got = {r.feature: r for r in drift.feature_drift(features).collect()}
    table = features.where("split <> 'valid'").toPandas()
    sides = table[table.split == "train"], table[table.split == "test"]
    for name, r in got.items():
        a, b = (s[name].dropna() for s in sides)
        assert close(r.train_missing, sides[0][name].isna().mean()) and close(r.test_missing, sides[1][name].isna().mean())
        if r.role == "categorical":
            want = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2
        else:
            at = np.union1d(a, b).astype(float)
            share = lambda v: np.searchsorted(np.sort(v.astype(float)), at, "right") / len(v)
            want = np.abs(share(a) - share(b)).max()
        assert close(r.distance, float(want)), name
    empty = drift.feature_drift(features.where("split = 'train'")).where("test_missing IS NOT NULL OR distance IS NOT NULL")
    assert len(got) > 20 and empty.count() == 0


def test_latest_export_row_counts(spark):
    # Made-up export files that report one ad and day several times.
    header = "date,market,clicks,currency"
    files = {
        "x/acc/2025-01-03-a.csv": [header, "2025-01-01,US,5,EUR", "2025-01-01,US,6,EUR", "2025-01-02,US,1,EUR"],
        "x/acc/2025-01-02-z.csv": [header, "2025-01-01,US,9,EUR"],
        "x/acc/other.csv": [header, "2025-01-01,US,7,EUR", "2025-01-01,,3,"],
        "x/two/2025-01-01.csv": [header, "2025-01-01,US,,USD"],
    }
    rows = [(f, n, line) for f, lines in files.items() for n, line in enumerate(lines, 1)]
    found = exports.latest_figures(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = sorted((r.file_name[2:], r.line_no, r.account, r.currency, r.clicks, r.reports) for r in found.collect())
    assert got == [
        ("acc/2025-01-03-a.csv", 3, "acc", "EUR", 6, 4),
        ("acc/2025-01-03-a.csv", 4, "acc", "EUR", 1, 1),
        ("acc/other.csv", 3, "acc", None, 3, 1),
        ("two/2025-01-01.csv", 2, "two", "USD", None, 1),
    ]
