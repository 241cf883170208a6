"""Bid policy and what-if projection on hand-worked rows."""

import pytest

from bidscope.operators import bidding, projection
from bidscope.operators.projection import Scenario

POLICY = [
    # predicted, current, bid_old, cap_min, cap_max -> ratio_capped, bid_new, change_pct
    ((2.2, 2.0, 1.0, 0.1, 5.0), (1.1, 1.1, 0.1)),
    ((9.0, 2.0, 1.0, 0.1, 5.0), (1.2, 1.2, 0.2)),
    ((-1.0, 2.0, 1.0, 0.1, 5.0), (0.8, 0.8, -0.2)),
    ((1.0, 0.0, 1.0, 0.1, 1.1), (1.2, 1.1, 0.1)),
    ((2.0, 2.0, 0.2, 0.6, 5.0), (1.0, 0.6, 2.0)),
    ((2.0, 2.0, 1.0, 3.0, 2.0), (1.0, 2.0, 1.0)),
    ((2.0, 2.0, 1.0, None, 5.0), (1.0, None, None)),
]


def _recs(spark, rows):
    schema = (
        "row_id bigint, split string, date date, market string, channel string, device string, campaign string, "
        "ad_group string, match_type string, query_theme string, product_category string, impressions double, "
        "clicks double, cost double, conversions bigint, revenue double, value_per_click double, "
        "value_per_click_pred double, bid_old double, bid_cap_min double, bid_cap_max double"
    )
    full = [
        (i, "test", None, "US", "search", "mobile", "c", "a", "exact", "q", "p", 100.0, 10.0, 5.0, 1, 20.0, cur, pred, old, lo, hi)
        for i, (pred, cur, old, lo, hi) in enumerate(rows)
    ]
    return bidding.recommendations(spark.createDataFrame(full, schema))


@pytest.mark.parametrize("inputs, expected", POLICY)
def test_policy(spark, inputs, expected):
    r = _recs(spark, [inputs]).collect()[0]
    for got, want in zip((r.ratio_capped, r.bid_new, r.change_pct), expected):
        assert (got is None and want is None) or got == pytest.approx(want)


PROJECTION = [
    (Scenario("conservative", 0.5, 1.0, 1.0), 1.21, (110, 60.5, 220, 11, 3.6364)),
    (Scenario("conservative", 0.5, 1.0, 1.0), 1.0, (100, 50, 200, 10, 4)),
    (Scenario("optimistic", 0.9, 1.15, 1.10), 1.0, (100, 50, 230, 11, 4.6)),
    (Scenario("optimistic", 0.9, 1.15, 1.10), None, (0, 0, 0, 0, 0)),
]


@pytest.mark.parametrize("scenario, bid_new, expected", PROJECTION)
def test_projection(spark, scenario, bid_new, expected):
    df = spark.createDataFrame(
        [(1, None, "US", "search", "mobile", 100.0, 50.0, 10, 0.0, 1.0, bid_new, 2.0)],
        "row_id bigint, date date, market string, channel string, device string, clicks double, cost double, "
        "conversions bigint, revenue double, bid_old double, bid_new double, value_per_click_pred double",
    )
    r = projection.project_outcomes(df, scenario).collect()[0]
    got = (r.clicks_pred, r.cost_pred, r.rev_pred, r.conv_pred, r.roas_pred)
    assert got == pytest.approx(expected, abs=1e-4)


def test_unknown_scenario_is_an_error(spark):
    table = spark.createDataFrame([("optimistic", 0.9, 1.15, 1.1)], "scenario string, elasticity double, vpc_bonus double, cvr_bonus double")
    with pytest.raises(ValueError):
        projection.get_scenario(table, "reckless")


def test_bids_stay_within_valid_caps(spark, small_folder):
    from bidscope.plans.workspace import Workspace

    recs = Workspace(spark, small_folder).recs
    bad = recs.where("bid_cap_min <= bid_cap_max AND (bid_new < bid_cap_min OR bid_new > bid_cap_max)")
    assert bad.count() == 0
