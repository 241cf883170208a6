"""Daily windows, buckets, alignment and KPI laws."""

import datetime

import pytest
from pyspark.sql import functions as F

from bidscope.operators import reports
from bidscope.plans import queries
from bidscope.plans.workspace import Workspace


def test_rolling_mean_counts_rows_not_days(spark):
    base = datetime.date(2024, 1, 1)
    days = [0, 1, 5, 6, 20, 21, 22, 40]
    rows = [(base + datetime.timedelta(days=d), float(i + 1)) for i, d in enumerate(days)]
    cols = "date date, cost double"
    df = spark.createDataFrame(rows, cols)
    for c in reports.DAILY_MEASURES[1:]:
        df = df.withColumn(c, F.col("cost"))
    got = [r.cost_roll for r in reports.rolling_means(df).collect()]
    assert got == pytest.approx([1, 1.5, 2, 2.5, 3, 3.5, 4, 5])


def test_alignment_keeps_valid_rows_on_the_first_test_date(spark):
    day = datetime.date(2024, 5, 1)
    split = spark.createDataFrame(
        [(1, "valid", day, "US", "search", "mobile", 1.0, 2.0, 1), (2, "test", day, "US", "search", "mobile", 1.0, 2.0, 1)],
        "row_id bigint, split string, date date, market string, channel string, device string, cost double, revenue double, conversions bigint",
    )
    recs = split.where("split = 'test'")
    assert sorted(r.row_id for r in reports.align_baseline(split, recs).collect()) == [1, 2]


def test_last_running_sum_equals_kpi_total(spark, small_folder):
    ws = Workspace(spark, small_folder)
    last = reports.cumulative_revenue(ws.daily).orderBy(F.col("date").desc()).first()
    kpi = reports.kpi_summary(ws.daily).first()
    assert last.rev_cum == pytest.approx(kpi.rev_base)


def test_every_bucket_is_listed(spark, small_folder):
    from bidscope.operators import projection

    ws = Workspace(spark, small_folder)
    out = reports.lift_by_bid_bucket(projection.bid_buckets(ws.increases)).collect()
    assert [r.bucket_order for r in out] == [1, 2, 3, 4, 5, 6]


def test_side_reports_are_stored_with_the_comparison(spark, small_folder, scratch, monkeypatch):
    monkeypatch.setattr(queries, "run_folder", lambda *_: scratch)
    days = queries.compare_scenario_reports(spark, small_folder)
    stored = lambda name: spark.read.parquet(f"{scratch}/{name}")
    assert days.count() == queries.daily_comparison(spark, small_folder).count()
    assert stored("kpi_summary").first() == pytest.approx(queries.kpi_summary(spark, small_folder).first())
    points = stored("bid_revenue_points").select("row_id").collect()
    assert sorted(points) == sorted(stored("recommendations").select("row_id").collect())
    for name in ("lift_by_bid_bucket", "lift_pivot", "bid_response", "segment_lift_market", "segment_lift_channel", "segment_lift_device"):
        assert stored(name).count() > 0
