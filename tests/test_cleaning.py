"""Cleaning: repair, drop, metrics and clipping on hand-worked rows."""

import pytest

from bidscope.operators import cleaning

SCHEMA = "row_id bigint, market string, channel string, device string, impressions bigint, clicks bigint, cost double, conversions bigint, revenue double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


METRIC_CASES = [
    # impressions, clicks, cost, conversions, revenue -> ctr, cpc, cvr, roas, cpa, vpc
    ((1000, 50, 25.0, 5, 200.0), (0.05, 0.5, 0.1, 8.0, 5.0, 3.9412)),
    ((10, 15, 4.0, 1, 30.0), (1.0, 0.4, 0.1, 7.5, 4.0, 2.8182)),
    ((0, 0, 0.0, 0, 0.0), (0.0, 0.0, 0.0, 0.0, 0.0, 1.0)),
    ((500, 0, 3.0, 0, 0.0), (0.0, 0.0, 0.0, 0.0, 0.0, 1.0)),
    ((200, 20, None, 2, 80.0), (0.1, 0.0, 0.1, 0.0, 0.0, 3.8571)),
    ((200, 20, 10.0, 2, None), (0.1, 0.5, 0.1, 0.0, 5.0, None)),
]


@pytest.mark.parametrize("inputs, expected", METRIC_CASES)
def test_metrics_before_clipping(spark, inputs, expected):
    df = _rows(spark, [(1, "US", "search", "mobile", *inputs)])
    out = cleaning.add_metrics(cleaning.repair_clicks(df)).collect()[0]
    got = tuple(out[c] for c in cleaning.METRIC_COLUMNS)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-9)


def test_null_clicks_row_is_dropped_not_repaired(spark):
    df = _rows(spark, [(1, "US", "search", "mobile", 10, None, 1.0, 0, 0.0), (2, "", "search", "mobile", 10, 20, 1.0, 0, 0.0)])
    kept = cleaning.drop_incomplete(cleaning.repair_clicks(df)).collect()
    assert [r.row_id for r in kept] == [2]
    assert kept[0].clicks == 10


def test_quality_counts_count_before_drop(spark):
    df = _rows(
        spark,
        [
            (1, "US", "search", "mobile", 10, 20, 1.0, 0, 0.0),
            (2, None, "search", "mobile", 10, 20, 1.0, 0, 0.0),
            (3, "US", "search", "mobile", None, 20, 1.0, 0, 0.0),
        ],
    )
    r = cleaning.quality_counts(df).collect()[0]
    assert (r.rows_loaded, r.clicks_gt_impressions, r.rows_kept) == (3, 2, 1)


def test_winsorize_example(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in [1, 2, 3, 4, 100, None]], "cost double")
    bounds = cleaning.clip_bounds(df, columns=("cost",))
    clipped = [r.cost for r in cleaning.winsorize(df, bounds).collect()]
    assert clipped[:5] == pytest.approx([1.04, 2, 3, 4, 96.16])
    assert clipped[5] is None


def test_cleaned_clicks_never_exceed_impressions(spark, small_folder):
    from bidscope.plans.workspace import Workspace

    ws = Workspace(spark, small_folder)
    enriched = cleaning.enrich(ws.raw)
    assert enriched.where("clicks > impressions").count() == 0
