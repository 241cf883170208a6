"""Reading, writing and describing tables, on small rows with known results."""

import pytest
from pyspark.sql import functions as F

from bidscope.operators import cleaning, encoding, splitting
from bidscope.plans import queries
from bidscope.plans.workspace import Workspace
from bidscope.sources import exports, snapshots


def test_csv_keeps_commas_quotes_and_a_market_called_na(spark, scratch):
    names = [f.name for f in snapshots.SNAPSHOT_SCHEMA]
    row = dict.fromkeys(names) | {"row_id": 1, "market": "NA", "campaign": 'Shoes, "Hero" line', "ad_group": '"', "cost": 1.5}
    df = spark.createDataFrame([tuple(row[n] for n in names)], snapshots.SNAPSHOT_SCHEMA)
    snapshots.write_csv(df, f"{scratch}/csv")
    assert snapshots.read_csv(spark, f"{scratch}/csv").collect() == df.collect()


def test_every_missing_column_is_named(spark):
    with pytest.raises(ValueError, match="b, c"):
        snapshots.require_columns(spark.createDataFrame([(1,)], "a int"), ["a", "b", "c"])


def test_long_quoted_fields_are_parsed(spark):
    long = '""' * 100_000
    lines = spark.createDataFrame([(f'a,"{long}",b',)], "line string")
    (fields,) = lines.select(exports.csv_fields(F.col("line"))).first()
    assert fields == ["a", '"' * 100_000, "b"]


def test_lines_of_a_file_without_header_are_rejected(spark):
    lines = spark.createDataFrame([("f", 2, "1,2"), ("g", 1, "date"), ("g", 2, "x")], "file_name string, line_no long, line string")
    assert [tuple(r) for r in exports.quarantine_lines(lines).collect()] == [("f", 2, "1,2", 2, None)]


def test_one_hot_pairs_know_only_training_categories(spark):
    rows = [(1, "train", "a", None), (2, "train", "b", "x"), (3, "test", "c", None), (4, "test", "a", "x")]
    df = spark.createDataFrame(rows, "row_id long, split string, market string, device string")
    got = {(r.row_id, r.feature, r.category) for r in encoding.one_hot_pairs(df, ["market", "device"]).collect()}
    assert got == {(1, "market", "a"), (1, "device", None), (2, "market", "b"), (2, "device", "x"), (3, "device", None), (4, "market", "a"), (4, "device", "x")}


def test_feature_table_has_no_date_and_labels_last(spark, small_folder):
    prepared = queries.prepare_splits(spark, small_folder)
    assert prepared.columns[:2] == ["row_id", "split"] and "date" not in prepared.columns
    assert set(prepared.columns[-len(splitting.LABELS) :]) == set(splitting.LABELS)
    roles = {r.column: r.role for r in queries.feature_roles(spark, small_folder).collect()}
    assert set(roles) == set(prepared.columns)
    assert (roles["market"], roles["clicks"], roles["row_id"], roles["value_per_click"]) == ("categorical", "numeric", "excluded", "excluded")


def test_parts_add_up_to_the_kpi_summary(spark, small_folder):
    whole = queries.kpi_summary(spark, small_folder).first()
    parts = queries.kpi_summary_by_old_bid(spark, small_folder).collect()
    assert {p.old_bid for p in parts} == {"positive", "zero"}
    for c in ("cost_base", "cost_rec", "rev_base", "rev_rec", "conv_base", "conv_rec", "rev_lift_abs"):
        assert sum(p[c] for p in parts) == pytest.approx(whole[c])
    groups = queries.kpi_summary_by_experiment_group(spark, small_folder).collect()
    assert {g.experiment_group for g in groups} == {"control", "treatment"} and sum(g.rev_base for g in groups) <= whole.rev_base


def test_redeliveries_are_counted_once(spark, small_folder):
    once = queries.remove_redeliveries(spark, small_folder)
    rows = spark.read.parquet(f"{small_folder}/ad_performance.parquet")
    assert once.agg(F.sum("deliveries")).first()[0] == rows.count() > once.count()
    assert once.select(*snapshots.SNAPSHOT_COLUMNS).distinct().count() == once.count()


def test_redeliveries_are_left_out_without_shuffling_whole_rows(spark, small_folder):
    ws = Workspace(spark, small_folder)
    once = queries._delivered_once(ws, cleaning.enrich, ("market", "cost"))
    kept = queries.remove_redeliveries(spark, small_folder).join(ws.enriched.select("row_id"), "row_id", "left_semi")
    ids = lambda df: sorted(r.row_id for r in df.select("row_id").collect())
    assert once.columns == ["market", "cost", "row_id"] and ids(once) == ids(kept)
    moved = [line for line in once._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert len(moved) == 1 and "digest" in moved[0] and "query_theme" not in moved[0]


def test_train_bounds_ignore_later_rows(spark, small_folder):
    train = queries.chronological_split(spark, small_folder).where("split = 'train'")
    rows = Workspace(spark, small_folder).enriched.join(train, "row_id", "left_semi").toPandas()
    for r in queries.clip_bounds_train_only(spark, small_folder).collect():
        values = rows[r.column].dropna()
        assert (r.lo, r.hi) == pytest.approx((values.quantile(0.01), values.quantile(0.99)))


def test_audit_counts_and_sums_up_every_column(spark):
    rows = [(1, "a", 2.0), (2, None, None), (3, "", 4.0)]
    df = spark.createDataFrame(rows, "row_id long, market string, cost double").withColumn("date", F.lit(None).cast("date"))
    got = [tuple(r) for r in snapshots.audit(df).collect()]
    assert got == [
        ("row_id", "bigint", 0, 3, 1.0, 3.0, 2.0, 1.0),
        ("market", "string", 1, 2, None, None, None, None),
        ("cost", "double", 1, 2, 2.0, 4.0, 3.0, pytest.approx(2**0.5)),
        ("date", "date", 3, 0, None, None, None, None),
    ]


def test_approximate_bounds_are_near_the_exact_ones(spark, small_folder):
    rows = Workspace(spark, small_folder).enriched.toPandas()
    for r in queries.clip_bounds_approx(spark, small_folder).collect():
        exact = rows[r.column].dropna().quantile
        assert exact(0.009) <= r.lo <= exact(0.011) and exact(0.989) <= r.hi <= exact(0.991)
