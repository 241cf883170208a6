"""Model: beats the mean predictor, scores unseen categories, survives save and load."""

import os

import pytest
from pyspark.sql import functions as F

from bidscope.config import LABELS
from bidscope.operators import model, splitting
from bidscope.plans import queries
from bidscope.plans.workspace import Workspace
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def fitted(spark, small_folder):
    features = splitting.prepare_splits(Workspace(spark, small_folder).cleaned)[0]
    return model.fit_vpc_model(features, {"maxIter": 10}), features


def test_beats_mean_predictor(fitted):
    fm, _ = fitted
    assert fm.metrics["mae"] < fm.metrics["baseline_mae"]


def test_every_labelled_row_and_tree_is_used(fitted):
    fm, features = fitted
    labelled = features.where("split = 'train' AND value_per_click IS NOT NULL").count()
    assert (fm.metrics["trees"], fm.metrics["train_rows"]) == (10, labelled)
    assert not fm.model.stages[-1].isSet("validationIndicatorCol")


def test_scores_unseen_categories(spark, fitted):
    fm, features = fitted
    row = features.where(F.col("split") == "test").limit(1).withColumn("market", F.lit("never-seen"))
    pred = fm.predict(row).collect()[0].value_per_click_pred
    assert pred is not None


def test_same_predictions_after_save_and_load(spark, fitted, scratch):
    fm, features = fitted
    path = os.path.join(scratch, "model")
    model.save_model(spark, fm, path)
    loaded = model.load_model(spark.newSession(), path)
    test = features.where(F.col("split") == "test")
    a = {r.row_id: r.value_per_click_pred for r in fm.predict(test).collect()}
    b = {r.row_id: r.value_per_click_pred for r in loaded.predict(test).collect()}
    assert a == b and loaded.metrics == fm.metrics


def test_importances_sum_to_one(spark, fitted):
    fm, _ = fitted
    rows = model.importances_frame(spark, fm).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


@pytest.fixture
def one_tree(monkeypatch):
    monkeypatch.setattr(queries, "MODEL_TREES", 1)
    monkeypatch.setattr(queries, "COMPARED_TREES", 1)


def test_every_valid_and_test_row_gets_a_prediction(spark, small_folder, one_tree):
    got = queries.predict_vpc(spark, small_folder)
    want = queries.chronological_split(spark, small_folder).where("split != 'train'")
    assert got.where("value_per_click_pred IS NULL").count() == 0
    keys = sorted(map(tuple, got.select("row_id", "split").collect()))
    assert keys == sorted(map(tuple, want.select("row_id", "split").collect()))


def test_model_without_target_inputs_is_judged_on_the_same_rows(spark, small_folder, one_tree, monkeypatch):
    seen = []
    fit = model.fit_vpc_model
    monkeypatch.setattr(model, "fit_vpc_model", lambda features, params: seen.append(fit(features, params)) or seen[-1])
    blind = queries.fit_vpc_model_without_target_inputs(spark, small_folder).first()
    full = queries.fit_vpc_model(spark, small_folder).first()
    same = lambda r: (r.train_rows, r.valid_rows, pytest.approx(r.baseline_mae))
    assert same(blind) == (full.train_rows, full.valid_rows, full.baseline_mae)
    hidden = {"revenue", "clicks", "ctr_calc", "cpc_calc", "cvr_calc"}
    assert set(queries.saved_vpc_model(spark, small_folder)[0].numeric) - set(seen[0].numeric) == hidden


def test_the_baseline_does_not_depend_on_where_bids_come_from(spark, small_folder, one_tree):
    columns = ["date", "cost", "rev", "conv", "roas", "cost_roll", "rev_roll", "conv_roll", "roas_roll", "rev_cum"]
    got = queries.compare_model_reports(spark, small_folder)
    want = queries.compare_scenario_reports(spark, small_folder)
    assert got.columns == want.columns
    assert diff_rows([tuple(r) for r in got.select(columns).collect()], [tuple(r) for r in want.select(columns).collect()], ordered=True) == []
