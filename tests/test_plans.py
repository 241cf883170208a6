"""Plan checks: no Python UDFs, filters reach the scan, the split has no global window."""

from bidscope.plans import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_no_global_window(spark, small_folder):
    for name in ("clean_and_engineer", "chronological_split", "bid_recommendations", "segment_lift_market", "kpi_summary"):
        plan = _plan(getattr(queries, name)(spark, small_folder))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name
    split_plan = _plan(queries.chronological_split(spark, small_folder))
    # The split is a filter with literal thresholds: no window, no sort, no single-partition exchange.
    # (A round-robin rebalance of a one-split scan is the only exchange allowed.)
    assert "Window" not in split_plan and "SinglePartition" not in split_plan
    assert "rangepartitioning" not in split_plan.lower() and "Sort [" not in split_plan
    assert "hashpartitioning" not in split_plan.lower()


def test_date_window_filter_is_pushed_to_the_scan(spark, small_folder):
    plan = _plan(queries.align_baseline(spark, small_folder))
    assert "PushedFilters" in plan and "date" in plan.split("PushedFilters")[1][:300]
