"""The staged run: what is reused, what is redone, and what it writes."""

import os

import pytest

from bidscope.operators import model
from bidscope.plans import queries, stages
from bidscope.plans.workspace import Workspace
from bidscope.sources.snapshots import write_table

TREES = {"maxIter": 2}


@pytest.fixture(scope="module")
def inputs(spark, small_folder, tmp_path_factory):
    """A copy of the raw table that a test may add rows to, and the scenarios."""
    raw = str(tmp_path_factory.mktemp("tables") / "raw")
    write_table(Workspace(spark, small_folder).raw.where("row_id % 3 = 0"), raw)
    return raw, os.path.join(small_folder, "scenarios.parquet")


def run(*args, **options):
    """The folders that a run returns, by stage."""
    return {stage: info["path"] for stage, info in stages.run_stages(*args, **options).items()}


def kpi(spark, paths):
    return spark.read.parquet(os.path.join(paths["compare"], "kpi_summary")).first()


def test_a_stopped_run_resumes_and_changes_are_noticed(spark, inputs, scratch, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(stages, "compare_reports", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(spark, *inputs, scratch, model_params=TREES)
    made = {s: stages._info(spark, scratch, s).get("path") for s in stages.STAGES}
    assert made["train"] and not made["compare"]

    first = run(spark, *inputs, scratch, model_params=TREES)
    assert {s: first[s] for s in ("clean", "split", "train")} == {s: made[s] for s in ("clean", "split", "train")}
    assert run(spark, *inputs, scratch, model_params=TREES) == first
    extremes = spark.read.parquet(stages._info(spark, scratch, "train")["extremes"])
    assert {(r.direction, r["rank"]) for r in extremes.collect()} == {(d, k) for d in ("increase", "decrease") for k in range(1, 6)}
    for name in ("daily_comparison", "kpi_table", "lift_by_bid_bucket", "top_segments", "segment_lift_market", "bid_revenue_points"):
        assert spark.read.parquet(os.path.join(first["compare"], name)).count() > 0

    other = run(spark, *inputs, scratch, scenario="conservative", model_params=TREES)
    assert other["train"] == first["train"] and kpi(spark, other).rev_rec < kpi(spark, first).rev_rec

    spark.read.parquet(inputs[0]).limit(50).write.mode("append").parquet(inputs[0])
    later = run(spark, *inputs, scratch, model_params=TREES)
    assert all(later[s] != first[s] for s in stages.STAGES)


def test_queries_share_one_run_and_its_fit(spark, small_folder, scratch, monkeypatch):
    fits, fit = [], model.fit_vpc_model
    monkeypatch.setattr(model, "fit_vpc_model", lambda *a: fits.append(a) or fit(*a))
    monkeypatch.setattr(queries, "MODEL_TREES", 1)
    monkeypatch.setattr(queries, "checkpoint_root", lambda _: scratch)
    split = queries.prepare_splits(spark, small_folder)
    assert not fits and split.columns[:3] == ["row_id", "split", "market"]
    recs = queries.train_and_recommend(spark, small_folder)
    assert recs.count() == split.where("split = 'test'").count()
    assert queries.fit_vpc_model(spark, small_folder).first().train_rows > 0
    assert queries.feature_importances(spark, small_folder).count() > 20 and len(fits) == 1
    # What the stages report and write: counts, figures, the split folders and the recommendations by change.
    info = queries._stages(spark, small_folder, "train")
    assert info["clean"]["quality"]["rows_kept"] == split.count() == sum(info["split"]["sizes"].values())
    assert {f for f in os.listdir(info["split"]["path"]) if "=" in f} == {"split=train", "split=valid", "split=test"}
    files = sorted(f for f in os.listdir(info["train"]["path"]) if f.startswith("part-"))
    changes = [r.change_pct for f in files for r in spark.read.parquet(os.path.join(info["train"]["path"], f)).collect() if r.change_pct is not None]
    assert changes == sorted(changes, reverse=True) and set(info["train"]["metrics"]) >= {"mae", "r2"}
    assert spark.read.parquet(info["train"]["extremes"]).count() == 10
