"""Named analyses over a folder of tables, each a function of (spark, folder).

Every function reads the folder's tables and returns a DataFrame; nothing is
collected except the few bounded scalars the stages need.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.config import CLIP_COLUMNS, SEASON_FLAGS
from bidscope.functions.calendar import add_calendar, add_season_flags, label_seasons
from bidscope.operators import  bidding, budget, cleaning, drift, elasticity, encoding, experiment, model
from bidscope.operators import projection, reach, reports, splitting, standin, uncertainty, unusual
from bidscope.operators.ranking import global_positions
from bidscope.plans import stages
from bidscope.plans.workspace import Workspace
from bidscope.session import checkpoint_root, run_folder
from bidscope.sources import exports, snapshots
from bidscope.sources.attempts import latest_attempt, new_attempt

#: Trees of the stored model that the analyses share; `run_stages` fits all of MODEL_PARAMS unless told otherwise.
MODEL_TREES = 100
#: Trees of the models that are only compared with each other.
COMPARED_TREES = 20
#: Projected cost that a market may reach, as a multiple of today's.
MARKET_GROWTH = Decimal("1.05")


def _run_root(spark: SparkSession, folder: str) -> str:
    """The folder under the checkpoint root that holds the stored run over the tables of `folder`."""
    name = "run-all-" + hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "bidscope", name)


def _stages(spark: SparkSession, folder: str, until: str) -> dict[str, dict]:
    """The stored stages over the tables of `folder`, up to `until`.

    All analyses share them, so each stage runs once for each state of the
    input files, and a stopped run is resumed.
    """
    ws = Workspace(spark, folder)
    out = _run_root(spark, folder)
    return stages.run_stages(spark, ws.path("ad_performance"), ws.path("scenarios"), out, model_params={"maxIter": MODEL_TREES}, until=until)


# Raw table checks --------------------------------------------------------------
def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of the raw snapshot table."""
    return snapshots.profile(Workspace(spark, folder).raw_as_stored)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw snapshots in delivery (row_id) order."""
    return snapshots.preview(Workspace(spark, folder).raw_as_stored, 5)


def column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: type, missing and present counts, summary statistics."""
    return snapshots.audit(Workspace(spark, folder).raw_as_stored)


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, rows with clicks > impressions, rows kept by cleaning."""
    return cleaning.quality_counts(Workspace(spark, folder).raw)


# Cleaning steps ------------------------------------------------------------------
def repair_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks capped at impressions, with a flag for repaired rows."""
    raw = Workspace(spark, folder).raw
    return cleaning.repair_clicks(raw, flag="repaired").select("row_id", "clicks", "repaired")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of snapshots with market, channel, device, impressions and clicks present."""
    raw = Workspace(spark, folder).raw
    return cleaning.drop_incomplete(cleaning.repair_clicks(raw)).select("row_id")


def _kept(ws: Workspace) -> DataFrame:
    return cleaning.drop_incomplete(cleaning.repair_clicks(ws.raw))


def clip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 1% and 99% bounds of the four heavy-tailed measures over kept rows."""
    ws = Workspace(spark, folder)
    return cleaning.bounds_frame(spark, cleaning.clip_bounds(_kept(ws)))


def clip_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate clipping bounds from a count and a sketch, for very large inputs."""
    ws = Workspace(spark, folder)
    return cleaning.bounds_frame(spark, cleaning.clip_bounds(_kept(ws), exact=False))


def winsorize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The four measures of kept rows clipped to their bounds."""
    ws = Workspace(spark, folder)
    return ws.cleaned.select("row_id", *CLIP_COLUMNS)


def add_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """CTR, CPC, CVR, ROAS, CPA and value per click of kept rows, before clipping."""
    ws = Workspace(spark, folder)
    return cleaning.add_metrics(_kept(ws)).select("row_id", *cleaning.METRIC_COLUMNS)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday, weekend flag, month and season flags of every snapshot."""
    raw = Workspace(spark, folder).raw
    return add_season_flags(add_calendar(raw)).select("row_id", "dow", "is_weekend", "month", *SEASON_FLAGS)


def season_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's month and the retail season of that month."""
    ws = Workspace(spark, folder)
    return label_seasons(ws.raw, ws.season_windows).select("row_id", "month", "season")


def clean_and_engineer(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table as stored: repaired, filtered, enriched and clipped snapshots."""
    return spark.read.parquet(_stages(spark, folder, "clean")["clean"]["path"])


# Split and features ----------------------------------------------------------------
def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned row's split by its position in date order."""
    return Workspace(spark, folder).enriched_split.select("row_id", "date", "split")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per split."""
    return splitting.split_sizes(Workspace(spark, folder).enriched_split)


def prepare_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Key, split, features and labels of every cleaned row, stored by split."""
    rows = spark.read.parquet(_stages(spark, folder, "split")["split"]["path"])
    return rows.select("row_id", "split", *(c for c in rows.columns if c not in ("row_id", "split")))


def feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of each column of the feature table: categorical, numeric or excluded.

    Only the table's schema is read, so the bounds and cuts stand in as constants.
    """
    ws = Workspace(spark, folder)
    bounds = cleaning.ClipBounds({c: (None, None) for c in CLIP_COLUMNS})
    cleaned, _ = cleaning.clean_and_engineer(ws.raw, bounds=bounds)
    return encoding.feature_roles_frame(spark, splitting.feature_table(cleaned.withColumn("split", F.lit("train"))))


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form one-hot indicators against the categories seen in train rows."""
    features = Workspace(spark, folder).features
    cats, _ = encoding.feature_roles(features)
    return encoding.one_hot_pairs(features, cats)


# Stand-in predictor ----------------------------------------------------------------
def segment_train_vpc(spark: SparkSession, folder: str) -> DataFrame:
    """Mean train value per click per segment, plus the overall mean."""
    return Workspace(spark, folder).segments


def standin_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in value-per-click predictions for valid and test rows."""
    return Workspace(spark, folder).standin.select("row_id", "split", "value_per_click_pred")


def regression_metrics_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Validation MAE and R² of the stand-in predictor."""
    pred = Workspace(spark, folder).standin.where(F.col("split") == "valid")
    return standin.regression_metrics(pred)


# Bids ----------------------------------------------------------------------------
def bid_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Capped bid changes for test rows from the stand-in predictions."""
    return Workspace(spark, folder).recs


def rank_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations numbered by change_pct descending (NULLs last), ties by row_id."""
    recs = Workspace(spark, folder).recs.select("row_id", "change_pct")
    order = [F.col("change_pct").desc_nulls_last(), F.col("row_id").asc()]
    return global_positions(recs, order).select("row_id", "position", "change_pct")


def top_bid_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest and five smallest recommended bid changes."""
    return bidding.top_bid_changes(Workspace(spark, folder).recs)


def bid_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range of recommended bids and changes, with raised / lowered / unchanged counts."""
    return bidding.bid_range(Workspace(spark, folder).recs)


# Projection ------------------------------------------------------------------------
def project_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Projected clicks, cost, revenue, conversions and ROAS under the default scenario."""
    return Workspace(spark, folder).projection


def project_all_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Projections of every recommendation under every scenario."""
    return Workspace(spark, folder).projection_all


def row_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Bid change and projected revenue change per projected row."""
    return Workspace(spark, folder).deltas


def bid_increases(spark: SparkSession, folder: str) -> DataFrame:
    """Projected rows whose bid was raised."""
    return Workspace(spark, folder).increases


def bid_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Bid-increase bucket of every raised bid."""
    inc = Workspace(spark, folder).increases
    return projection.bid_buckets(inc).select("row_id", "bid_change_pct", "bid_bucket", "bucket_order")


def bid_revenue_points(spark: SparkSession, folder: str) -> DataFrame:
    """Bid change (percent) against revenue change, one point per projected row."""
    return projection.bid_revenue_points(Workspace(spark, folder).deltas)


# Reports ---------------------------------------------------------------------------
def align_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline snapshots in the recommendations' date window."""
    return Workspace(spark, folder).aligned


def daily_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline cost, revenue and conversions per day."""
    return reports.daily_baseline(Workspace(spark, folder).aligned)


def daily_projected(spark: SparkSession, folder: str) -> DataFrame:
    """Projected cost, revenue and conversions per day."""
    return reports.daily_projected(Workspace(spark, folder).projection)


def daily_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Daily baseline against projected totals with ROAS."""
    return Workspace(spark, folder).daily


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row trailing means of the daily comparison."""
    return reports.rolling_means(Workspace(spark, folder).daily)


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running baseline and projected revenue by day."""
    daily = Workspace(spark, folder).daily
    return reports.cumulative_revenue(daily).select("date", "rev", "rev_pred", "rev_cum", "rev_pred_cum")


def compare_scenario_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Daily comparison with rolling means and running revenue, under the default scenario.

    The side reports (KPIs, lift by bid bucket and segment, bid response and
    others) are stored beside it, from the same projection.
    """
    ws, path = Workspace(spark, folder), run_folder(spark, "scenario-reports")
    # Every report reads the split rows or the recommendations, so both are stored once.
    rows, recs = os.path.join(path, "split_rows"), os.path.join(path, "recommendations")
    snapshots.write_table(ws.split, rows)
    split = spark.read.parquet(rows)
    snapshots.write_table(bidding.recommendations(standin.standin_predictions(split)), recs)
    stages.write_reports(split, spark.read.parquet(recs), ws.scenario, path)
    return spark.read.parquet(os.path.join(path, "daily_comparison")).orderBy("date")


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline against recommended totals and the revenue lift."""
    return reports.kpi_summary(Workspace(spark, folder).daily)


def kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline KPIs as rows."""
    return reports.kpi_table(reports.kpi_summary(Workspace(spark, folder).daily))


def kpi_summary_like_for_like(spark: SparkSession, folder: str) -> DataFrame:
    """KPI summary with the baseline restricted to the recommended rows themselves.

    Every test row has exactly one recommendation, so restricting the aligned
    baseline to rows with a projection is a filter on the split, not a join.
    """
    ws = Workspace(spark, folder)
    base = reports.daily_baseline(ws.aligned.where(F.col("split") == "test"))
    daily = reports.daily_comparison(base, reports.daily_projected(ws.projection))
    return reports.kpi_summary(daily)


def scenario_kpi_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """KPI summary under every scenario; totals are 0 where no day can be compared."""
    ws = Workspace(spark, folder)
    kpi = reports.kpi_summary(ws.daily_all_scenarios(), by=("scenario",))
    return ws.scenarios.select("scenario").join(kpi, "scenario", "left").fillna(0.0)


def kpi_summary_by_old_bid(spark: SparkSession, folder: str) -> DataFrame:
    """KPI summary separately for rows with and without a positive old bid.

    A row without an old bid is projected from a tiny one, so a few such rows
    can hold most of the projected revenue.
    """
    ws = Workspace(spark, folder)
    part = F.when(F.col("bid_old") > 0, "positive").otherwise("zero")
    aligned = reports.align_baseline(ws.split, ws.recs, extra=("bid_old",)).withColumn("old_bid", part)
    both = spark.createDataFrame([("positive",), ("zero",)], "old_bid string")
    return reports.kpi_summary_by_part(aligned, ws.projection.withColumn("old_bid", part), "old_bid", both)


def kpi_summary_by_experiment_group(spark: SparkSession, folder: str) -> DataFrame:
    """KPI summary separately for the control and treatment groups."""
    ws = Workspace(spark, folder)
    group = "experiment_group"
    recs = bidding.recommendations(ws.standin, extra=(group,))
    aligned = reports.align_baseline(ws.split, recs, extra=(group,))
    return reports.kpi_summary_by_part(aligned, projection.project_outcomes(recs, ws.scenario, extra=(group,)), group)


def segment_lift_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline against projected revenue by product category."""
    ws = Workspace(spark, folder)
    aligned = reports.align_baseline(ws.split, ws.recs, extra=("product_category",))
    projected = projection.project_outcomes(ws.recs, ws.scenario, extra=("product_category",))
    return reports.segment_lift(aligned, projected, "product_category")


def clip_bounds_train_only(spark: SparkSession, folder: str) -> DataFrame:
    """The clipping bounds fitted on train rows only, so that later rows don't shape them."""
    train = Workspace(spark, folder).enriched_split.where(F.col("split") == "train")
    return cleaning.bounds_frame(spark, cleaning.clip_bounds(train))


def remove_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered snapshot once, under its first row_id, with its number of deliveries."""
    columns = list(snapshots.SNAPSHOT_COLUMNS)
    once = Workspace(spark, folder).raw.groupBy(*columns).agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("deliveries"))
    return once.select("row_id", *columns, "deliveries")


def _delivered_once(ws: Workspace, clean: Callable[[DataFrame], DataFrame], columns: Sequence[str]) -> DataFrame:
    """`columns` and `row_id` of the rows that `clean` makes of the raw ones, without re-deliveries.

    Raw rows are equal if they agree in all their columns. A digest stands for
    these, so that no more than it and `columns` are shuffled.
    """
    # Adding zero makes one number of 0.0 and -0.0, which are equal.
    whole = F.struct(*((F.col(c) + F.lit(0.0)).alias(c) if isinstance(kind, T.DoubleType) else c for c, kind in snapshots.SNAPSHOT_FIELDS))
    rows = clean(ws.raw.withColumn("digest", F.unhex(F.md5(F.to_json(whole)))))
    return rows.groupBy("digest", *columns).agg(F.min("row_id").alias("row_id")).drop("digest")


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a segment's cost, revenue or conversions were far from usual, or on which it fell silent."""
    rows = _delivered_once(Workspace(spark, folder), cleaning.enrich, (*unusual.PARTS, "date", *unusual.MEASURES))
    # The days are read twice: for the latest one, and for the comparison.
    path = run_folder(spark, "segment-days")
    snapshots.write_table(unusual.segment_days(rows), path)
    return unusual.unusual_days(snapshots.read_raw(spark, path))


def market_lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The projected revenue lift of each market with a 95% interval, to tell real differences from chance."""
    return uncertainty.lift_interval(Workspace(spark, folder).projection)


def active_ads_28_days(spark: SparkSession, folder: str) -> DataFrame:
    """The different ads that ran in each market in the 28 days up to every date, from stored daily summaries."""
    path = run_folder(spark, "daily-reach")
    snapshots.write_table(reach.daily_reach(cleaning.enrich(Workspace(spark, folder).raw)), path)
    return reach.active_ads(snapshots.read_raw(spark, path))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which model inputs have changed since training, to know when a saved model no longer fits."""
    return drift.feature_drift(Workspace(spark, folder).features)


def experiment_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the treatment group did better than control on each metric, and how sure that is."""
    return experiment.experiment_readout(Workspace(spark, folder).cleaned)


def bids_within_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Which recommended bids to apply so that projected cost does not exceed today's."""
    ws = Workspace(spark, folder)
    return budget.bids_within_budget(ws.recs, ws.scenario)


def bids_within_market_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Which recommended bids to apply so that no market costs over 5% more than today, and all together no more than today."""
    ws = Workspace(spark, folder)
    return budget.bids_within_market_budgets(ws.recs, ws.scenario, F.col("cost") * MARKET_GROWTH, F.col("cost"))


def lift_by_bid_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, total and mean projected revenue lift per bid-increase bucket."""
    return reports.lift_by_bid_bucket(projection.bid_buckets(Workspace(spark, folder).increases))


def lift_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Market by channel grid of mean projected revenue lift where bids were raised."""
    return reports.lift_pivot(Workspace(spark, folder).increases)


def bid_response(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bid increase against mean revenue lift per market and channel."""
    return reports.bid_response(Workspace(spark, folder).increases)


def top_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen segments with raised bids that gain the most projected revenue."""
    return reports.top_segments(Workspace(spark, folder).increases)


def segment_lift_market(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline against projected revenue by market, end to end from the raw table."""
    ws = Workspace(spark, folder)
    return reports.segment_lift(ws.aligned, ws.projection, "market")


def segment_lift_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline against projected revenue by channel."""
    ws = Workspace(spark, folder)
    return reports.segment_lift(ws.aligned, ws.projection, "channel")


def segment_lift_device(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline against projected revenue by device."""
    ws = Workspace(spark, folder)
    return reports.segment_lift(ws.aligned, ws.projection, "device")


def segment_lift_by_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Market revenue lift under every scenario."""
    ws = Workspace(spark, folder)
    return reports.segment_lift(ws.aligned, ws.projection_all, "market", scenario=True)


# Platform exports ------------------------------------------------------------------
def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot rows parsed from raw export lines, matched by header name."""
    return exports.ingest_exports(Workspace(spark, folder).export_lines)


def quarantine_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export data lines whose field count does not match their header."""
    return exports.quarantine_lines(Workspace(spark, folder).export_lines)


def export_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required snapshot columns missing from each export file's header."""
    return exports.missing_columns(Workspace(spark, folder).export_lines)


def coerce_export_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The five measures of export data lines as numbers, unparseable as zero."""
    return exports.coerce_export_measures(Workspace(spark, folder).export_lines)


def account_spend_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, conversions and revenue per ad account and currency."""
    return exports.account_spend(Workspace(spark, folder).export_lines)


def latest_export_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reported figures of every ad and day, since exports overlap and correct past days."""
    return exports.latest_figures(Workspace(spark, folder).export_lines)


def clean_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows cleaned like the snapshot table, clipped on their own quantiles."""
    # The clipping bounds take several passes, so the lines are parsed once and kept as columns.
    parsed = run_folder(spark, "parsed-exports")
    snapshots.write_table(exports.ingest_exports(Workspace(spark, folder).export_lines), parsed)
    typed = snapshots.read_raw(spark, parsed)
    cleaned, _ = cleaning.clean_and_engineer(typed, key=exports.EXPORT_KEY)
    return cleaned


# Model -----------------------------------------------------------------------------
def saved_vpc_model(spark: SparkSession, folder: str) -> tuple[model.FittedModel, str]:
    """The model of the stored run, fitted if there is none for the present input files, and the folder that holds it."""
    path = _stages(spark, folder, "train")["train"]["model"]
    return model.load_model(spark, path), path


def fit_vpc_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the value-per-click model; train and valid rows, MAE, R² and a mean baseline's MAE."""
    return model.metrics_frame(spark, saved_vpc_model(spark, folder)[0])


def fit_vpc_model_without_target_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The model's validation figures when it cannot see what defines its target.

    Left out are revenue and clicks, and the ratios that reveal clicks.
    """
    features = Workspace(spark, folder).features.drop("revenue", "clicks", "ctr_calc", "cpc_calc", "cvr_calc")
    return model.metrics_frame(spark, model.fit_vpc_model(features, {"maxIter": COMPARED_TREES}))


def model_in_use(spark: SparkSession, folder: str) -> model.FittedModel:
    """The model that `retrain_and_publish` last put into use, or the saved one before its first run."""
    path = latest_attempt(spark, os.path.join(_run_root(spark, folder), "model-in-use"))
    if path is None:
        return saved_vpc_model(spark, folder)[0]
    return model.load_model(spark, spark.read.text(path).first()[0])


def predict_vpc(spark: SparkSession, folder: str) -> DataFrame:
    """Model predictions for every valid and test row."""
    fitted, _ = saved_vpc_model(spark, folder)
    scored = fitted.predict(prepare_splits(spark, folder).where(F.col("split").isin("valid", "test")))
    return scored.select("row_id", "split", "value_per_click_pred")


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The model's encoded input features ranked by importance."""
    fitted, _ = saved_vpc_model(spark, folder)
    return model.importances_frame(spark, fitted)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model and its metrics again, load them in a new session, and compare test predictions."""
    fitted, _ = saved_vpc_model(spark, folder)
    path = run_folder(spark, "vpc-model")
    model.save_model(spark, fitted, path)
    loaded = model.load_model(spark.newSession(), path)
    same = all(fitted.metrics[k] == loaded.metrics[k] for k in ("mae", "r2"))
    once = fitted.predict(prepare_splits(spark, folder).where("split = 'test'")).withColumnRenamed("value_per_click_pred", "pred_before")
    twice = loaded.predict(once)
    return twice.select("row_id", "pred_before", F.col("value_per_click_pred").alias("pred_after"), F.lit(same).alias("metrics_equal"))


def train_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Bid recommendations for test rows from the fitted model's predictions, as stored by change, largest first."""
    return spark.read.parquet(_stages(spark, folder, "train")["train"]["path"])


def compare_model_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The daily comparison when the bids come from the fitted model; its side reports are stored beside it."""
    path = _stages(spark, folder, "compare")["compare"]["path"]
    return spark.read.parquet(os.path.join(path, "daily_comparison")).orderBy("date")


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run cleaning, splitting, training and comparison, resuming a stopped run."""
    return spark.read.parquet(os.path.join(_stages(spark, folder, "compare")["compare"]["path"], "kpi_summary"))
