"""The four stages of the method as one resumable job.

1. clean: repair, filter, enrich and clip the raw snapshots; write the cleaned table.
2. split: cut the cleaned table chronologically; write features and labels
   partitioned by split, and the cut thresholds.
3. train: fit the value-per-click model on train, validate it, score test rows,
   turn predictions into bid recommendations; write model, metrics,
   recommendations (sorted by change_pct, largest first) and the five largest
   and smallest changes.
4. compare: project the recommendations under a scenario and write the daily
   comparison and its side reports.

Every stage reads the previous stage's written output, so each stage boundary
cuts lineage, and each writes a completion marker last, naming its output and
what it was made from: the state of the input files, the parameters, and the
output of the stage before. A rerun reads back the stages for which this still
holds and recomputes the others, so a run stopped at any point completes with
the same outputs as an uninterrupted run, and changed inputs are never missed. Each write goes to a fresh attempt folder and
the marker points at it: a stage's new output replaces its earlier one for
every reader, and nothing an earlier run wrote is deleted.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.config import DEFAULT_SCENARIO, MODEL_PARAMS
from bidscope.operators import bidding, cleaning, model, projection, reports, splitting
from bidscope.sources.attempts import file_state, latest_attempt, new_attempt
from bidscope.sources.snapshots import read_snapshots, write_table

STAGES = ("clean", "split", "train", "compare")
log = logging.getLogger(__name__)


def _mark(spark: SparkSession, out: str, stage: str, info: Mapping) -> None:
    path = new_attempt(os.path.join(out, "_stages", stage))
    spark.createDataFrame([(json.dumps(dict(info)),)], "info string").coalesce(1).write.text(path)


def _info(spark: SparkSession, out: str, stage: str) -> dict:
    path = latest_attempt(spark, os.path.join(out, "_stages", stage))
    return json.loads(spark.read.text(path).first()[0]) if path else {}


def _plan_from(info: Mapping) -> splitting.SplitPlan:
    cuts = tuple(splitting.Cut(**c) for c in info["cuts"])
    return splitting.SplitPlan(info["n"], cuts)


def run_stages(
    spark: SparkSession,
    raw_path: str,
    scenarios_path: str,
    out: str,
    scenario: str = DEFAULT_SCENARIO,
    model_params: Mapping | None = None,
    until: str = "compare",
) -> dict[str, dict]:
    """Run (or resume) the stages up to `until`; returns what each stage's marker says.

    That is its output folder (`path`) and its report: rows loaded, repaired and
    kept; rows per split; the model's folder and validation metrics. Reports are logged too.
    """
    paths = {
        "cleaned": os.path.join(out, "cleaned"),
        "splits": os.path.join(out, "splits"),
        "model": os.path.join(out, "model"),
        "recommendations": os.path.join(out, "recommendations"),
        "extremes": os.path.join(out, "extremes"),
        "reports": os.path.join(out, "reports"),
    }
    run = _Run(spark, out)
    inputs = file_state(spark, raw_path)
    params = {**MODEL_PARAMS, **(model_params or {})}

    def clean() -> dict:
        raw = read_snapshots(spark, raw_path)
        cleaned, bounds = cleaning.clean_and_engineer(raw)
        target = new_attempt(paths["cleaned"])
        write_table(cleaned, target)
        return {"path": target, "bounds": bounds.bounds, "quality": cleaning.quality_counts(raw).first().asDict()}

    clean_info = run.stage("clean", [inputs], clean)
    if until == "clean":
        return run.done
    cleaned = spark.read.parquet(clean_info["path"])

    def split() -> dict:
        prepared, plan = splitting.prepare_splits(cleaned)
        target = new_attempt(paths["splits"])
        write_table(prepared, target, partition_by=("split",))
        return {"path": target, "n": plan.n, "cuts": [c.__dict__ for c in plan.cuts], "sizes": plan.sizes}

    split_info = run.stage("split", [], split)
    if until == "split":
        return run.done
    plan = _plan_from(split_info)

    def train() -> dict:
        fitted = model.fit_vpc_model(spark.read.parquet(split_info["path"]), params)
        fitted.bounds = clean_info["bounds"]
        model_path = new_attempt(paths["model"])
        model.save_model(spark, fitted, model_path)
        test = cleaned.withColumn("split", plan.split_column()).where(F.col("split") == "test")
        recs = bidding.recommendations(fitted.predict(test))
        target = new_attempt(paths["recommendations"])
        write_table(recs.orderBy(F.col("change_pct").desc_nulls_last(), F.col("row_id").asc()), target)
        extremes = new_attempt(paths["extremes"])
        write_table(bidding.top_bid_changes(spark.read.parquet(target)), extremes)
        return {"path": target, "model": model_path, "extremes": extremes, "metrics": fitted.metrics}

    recs = spark.read.parquet(run.stage("train", [params], train)["path"])
    if until == "train":
        return run.done

    def compare() -> dict:
        scen = projection.get_scenario(spark.read.parquet(scenarios_path), scenario)
        target = new_attempt(paths["reports"])
        write_reports(cleaned.withColumn("split", plan.split_column()), recs, scen, target)
        return {"path": target, "scenario": scenario}

    run.stage("compare", [scenario, file_state(spark, scenarios_path)], compare)
    return run.done


class _Run:
    """The stages of one run, each reused if it was made from the same things."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out, self.before, self.done = spark, out, "", {}

    def stage(self, name: str, made_from: list, work: Callable[[], dict]) -> dict:
        """What the stage's marker says, after doing its work if needed."""
        made_from = json.loads(json.dumps([self.before, *made_from]))
        info = _info(self.spark, self.out, name)
        if info.get("made_from") != made_from:
            info = {**work(), "made_from": made_from}
            _mark(self.spark, self.out, name, info)
        self.before = info["path"]
        self.done[name] = info
        log.info("%s: %s", name, {k: v for k, v in info.items() if k != "made_from"})
        return info


def compare_reports(cleaned_split: DataFrame, recs: DataFrame, scenario: projection.Scenario) -> dict[str, DataFrame]:
    """The daily comparison and every side report, from one projection."""
    proj = projection.project_outcomes(recs, scenario)
    aligned = reports.align_baseline(cleaned_split, recs)
    daily = reports.daily_comparison(reports.daily_baseline(aligned), reports.daily_projected(proj))
    deltas = projection.row_deltas(proj)
    inc = projection.bid_increases(deltas)
    kpi = reports.kpi_summary(daily)
    return {
        "daily_comparison": reports.comparison_table(daily),
        "kpi_summary": kpi,
        "kpi_table": reports.kpi_table(kpi),
        "lift_by_bid_bucket": reports.lift_by_bid_bucket(projection.bid_buckets(inc)),
        "lift_pivot": reports.lift_pivot(inc),
        "bid_response": reports.bid_response(inc),
        "top_segments": reports.top_segments(inc),
        "segment_lift_market": reports.segment_lift(aligned, proj, "market"),
        "segment_lift_channel": reports.segment_lift(aligned, proj, "channel"),
        "segment_lift_device": reports.segment_lift(aligned, proj, "device"),
        "bid_revenue_points": projection.bid_revenue_points(deltas),
    }


def write_reports(cleaned_split: DataFrame, recs: DataFrame, scenario: projection.Scenario, target: str) -> None:
    """Store every report of `compare_reports` in a folder of its name under `target`."""
    for name, df in compare_reports(cleaned_split, recs, scenario).items():
        write_table(df, os.path.join(target, name))
