"""Every analysis with reference SQL agrees with DuckDB on the small and odd tables."""

import duckdb
import pytest

from bidscope.plans import queries
from bidscope.plans.reference_sql import ORACLE_SQL
from tests.compare import diff_rows

ORDERED = {
    "daily_comparison",
    "rolling_means",
    "cumulative_revenue",
    "compare_scenario_reports",
    "lift_by_bid_bucket",
    "lift_pivot",
    "segment_lift_market",
    "segment_lift_channel",
    "segment_lift_device",
    "segment_lift_by_scenario",
    "segment_lift_by_product_category",
}


def _duck(folder):
    con = duckdb.connect()
    for t in ("ad_performance", "scenarios", "season_windows", "export_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, small_folder, name):
    want = _duck(small_folder).execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(queries, name)(spark, small_folder).collect()]
    assert diff_rows(got, want, ordered=name in ORDERED) == []


@pytest.mark.parametrize("name", ["clean_and_engineer", "bid_recommendations", "kpi_summary", "segment_lift_market"])
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    want = _duck(odd_folder).execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(queries, name)(spark, odd_folder).collect()]
    assert diff_rows(got, want, ordered=name in ORDERED) == []
