"""Baseline against projected reports: daily series, KPIs, lifts by segment and bucket.

Aggregates come before joins, so every join is between per-date or per-segment
tables (one row per key) rather than between row-level tables. Windows run
over the per-date table only, which holds one row per calendar day (per
scenario when several are compared, partitioned by scenario).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.config import BUBBLE_MAX, BUBBLE_MIN, BUCKET_LABELS, ROLL_ROWS
from bidscope.functions.expressions import floored_div, zero_if_missing

KNOWN_CHANNELS = ("search", "shopping", "social", "display", "video")
MAX_PIVOT_COLUMNS = 1_000
KPI_COLUMNS = (
    "cost_base",
    "cost_rec",
    "rev_base",
    "rev_rec",
    "conv_base",
    "conv_rec",
    "roas_base",
    "roas_rec",
    "rev_lift_abs",
    "rev_lift_pct",
)
DAILY_MEASURES = ("cost", "rev", "conv", "roas", "cost_pred", "rev_pred", "conv_pred", "roas_pred")


def date_window(recs: DataFrame) -> tuple:
    """(first, last) non-NULL date of the recommendations; (None, None) if none."""
    row = recs.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def align_baseline(cleaned_split: DataFrame, recs: DataFrame, key: str = "row_id", extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned rows of every split dated within the recommendations' window.

    The window's two dates become literals, so the filter reaches the scan.
    Rows of the valid split on the first test date are included: the
    baseline can cover more rows than the projection. `extra` names further
    columns to keep.
    """
    lo, hi = date_window(recs)
    base = cleaned_split.select(key, "split", "date", "market", "channel", "device", "cost", "revenue", "conversions", *extra)
    if lo is None:
        base = base.where(F.lit(False))
    else:
        base = base.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    return base.withColumns({c: zero_if_missing(c) for c in ("cost", "revenue", "conversions")})


def daily_baseline(aligned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date: cost, rev, conv sums of the aligned baseline."""
    return (
        aligned.where(F.col("date").isNotNull())
        .groupBy(*by, "date")
        .agg(
            F.sum("cost").alias("cost"),
            F.sum("revenue").alias("rev"),
            F.sum("conversions").alias("conv"),
        )
    )


def daily_projected(proj: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL date: cost_pred, rev_pred, conv_pred sums of the projection."""
    return (
        proj.where(F.col("date").isNotNull())
        .groupBy(*by, "date")
        .agg(
            F.sum("cost_pred").alias("cost_pred"),
            F.sum("rev_pred").alias("rev_pred"),
            F.sum("conv_pred").alias("conv_pred"),
        )
    )


def daily_comparison(base_daily: DataFrame, proj_daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dates present on both sides, with baseline and projected ROAS, in date order."""
    joined = proj_daily.join(base_daily, "date", "inner")
    out = joined.select(
        *by,
        "date",
        "cost",
        "rev",
        "conv",
        "cost_pred",
        "rev_pred",
        "conv_pred",
        floored_div("rev", "cost").alias("roas"),
        floored_div("rev_pred", "cost_pred").alias("roas_pred"),
    )
    return out.orderBy(*by, "date")


def _by_date(by: Sequence[str]):
    w = Window.partitionBy(*by) if by else Window
    return w.orderBy("date")


def rolling_means(daily: DataFrame, n: int = ROLL_ROWS, by: Sequence[str] = ()) -> DataFrame:
    """Trailing means over the current and up to n-1 preceding rows (rows, not days)."""
    w = _by_date(by).rowsBetween(-(n - 1), 0)
    return daily.withColumns({f"{c}_roll": F.avg(c).over(w) for c in DAILY_MEASURES}).orderBy(*by, "date")


def cumulative_revenue(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Running totals of baseline and projected revenue in date order."""
    w = _by_date(by).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumns({"rev_cum": F.sum("rev").over(w), "rev_pred_cum": F.sum("rev_pred").over(w)})


def comparison_table(daily: DataFrame, n: int = ROLL_ROWS, by: Sequence[str] = ()) -> DataFrame:
    """The daily comparison with its rolling means and running revenue totals."""
    rolled = rolling_means(daily, n, by)
    return cumulative_revenue(rolled, by).orderBy(*by, "date")


def kpi_summary(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals over the compared days, ROAS as ratios of sums, and the revenue lift."""
    sums = {
        "cost_base": "cost",
        "cost_rec": "cost_pred",
        "rev_base": "rev",
        "rev_rec": "rev_pred",
        "conv_base": "conv",
        "conv_rec": "conv_pred",
    }
    return _with_ratios(daily.groupBy(*by).agg(*[F.coalesce(F.sum(src), F.lit(0.0)).alias(name) for name, src in sums.items()]), by)


def _with_ratios(agg: DataFrame, by: Sequence[str]) -> DataFrame:
    """KPI totals with ROAS and lift, in the order of KPI_COLUMNS."""
    lift = F.col("rev_rec") - F.col("rev_base")
    return agg.select(
        *by,
        *KPI_COLUMNS[:6],
        floored_div("rev_base", "cost_base").alias("roas_base"),
        floored_div("rev_rec", "cost_rec").alias("roas_rec"),
        lift.alias("rev_lift_abs"),
        (F.lit(100.0) * floored_div(lift, "rev_base")).alias("rev_lift_pct"),
    )


def kpi_summary_by_part(aligned: DataFrame, proj: DataFrame, part: str, parts: DataFrame | None = None) -> DataFrame:
    """The KPI summary of each value of column `part`, on the days that `kpi_summary` compares.

    Rows for the values in `parts`, or else for the non-null ones in the
    baseline; a side without rows gives 0. Both sides are summed per day first,
    so that only small tables are joined.
    """
    base, pred = daily_baseline(aligned, (part,)), daily_projected(proj, (part,))
    sides = []
    for side, other, names in (
        (base, pred, {"cost": "cost_base", "rev": "rev_base", "conv": "conv_base"}),
        (pred, base, {"cost_pred": "cost_rec", "rev_pred": "rev_rec", "conv_pred": "conv_rec"}),
    ):
        compared = side.join(other.select("date").distinct(), "date", "left_semi")
        sides.append(compared.groupBy(part).agg(*[F.sum(c).alias(name) for c, name in names.items()]).where(F.col(part).isNotNull()))
    parts = sides[0].select(part) if parts is None else parts
    joined = parts.join(sides[0], part, "left").join(sides[1], part, "left").fillna(0.0)
    return _with_ratios(joined, (part,))


def kpi_table(kpi: DataFrame) -> DataFrame:
    """The four headline KPIs as rows: kpi, baseline, recommended."""
    pairs = [("Cost", "cost"), ("Revenue", "rev"), ("Conversions", "conv"), ("ROAS", "roas")]
    arr = F.array(
        *[
            F.struct(F.lit(name).alias("kpi"), F.col(f"{p}_base").alias("baseline"), F.col(f"{p}_rec").alias("recommended"))
            for name, p in pairs
        ]
    )
    return kpi.select(F.inline(arr))


def lift_by_bid_bucket(buckets: DataFrame, labels: Sequence[str] = BUCKET_LABELS) -> DataFrame:
    """Per bucket, all of them even if empty: rows, total and mean revenue lift."""
    spark = buckets.sparkSession
    table = spark.createDataFrame(
        [(lab, i + 1) for i, lab in enumerate(labels)], "bid_bucket string, bucket_order int"
    )
    agg = (
        buckets.where(F.col("bid_bucket").isNotNull())
        .groupBy("bid_bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("rev_change_abs").alias("rev_lift"),
            F.avg("rev_change_abs").alias("avg_lift"),
        )
    )
    out = F.broadcast(table).join(agg, "bid_bucket", "left")
    return out.select(
        "bid_bucket",
        "bucket_order",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rev_lift", F.lit(0.0)).alias("rev_lift"),
        "avg_lift",
    ).orderBy("bucket_order")


def pivot_values(df: DataFrame, column: str, known: Sequence[str] = KNOWN_CHANNELS) -> list[str]:
    """Distinct non-NULL values of `column`: known ones in their order, then others sorted."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().limit(MAX_PIVOT_COLUMNS + 1).collect()
    if len(rows) > MAX_PIVOT_COLUMNS:
        raise ValueError(f"more than {MAX_PIVOT_COLUMNS} values of {column} to pivot")
    present = {r[0] for r in rows}
    return [v for v in known if v in present] + sorted(present - set(known))


def lift_pivot(increases: DataFrame, rows: str = "market", cols: str = "channel", values: Sequence[str] | None = None) -> DataFrame:
    """Mean revenue lift per (rows, cols) cell, 0.0 for empty cells, rows by cell sum descending."""
    base = increases.where(F.col(rows).isNotNull() & F.col(cols).isNotNull())
    values = list(values) if values is not None else pivot_values(base, cols)
    grid = base.groupBy(rows).pivot(cols, values).agg(F.avg("rev_change_abs"))
    grid = grid.fillna(0.0, subset=values) if values else grid
    total = sum((F.col(f"`{v}`") for v in values), F.lit(0.0))
    return grid.select(rows, *[F.col(f"`{v}`") for v in values]).orderBy(total.desc(), F.col(rows).asc())


def bid_response(increases: DataFrame, by: Sequence[str] = ("market", "channel")) -> DataFrame:
    """Per group: 100 x mean bid change, mean revenue lift, rows and bubble size."""
    keyed = increases
    for c in by:
        keyed = keyed.where(F.col(c).isNotNull())
    agg = keyed.groupBy(*by).agg(
        (F.lit(100.0) * F.avg("bid_change_pct")).alias("avg_bid_change_pct"),
        F.avg("rev_change_abs").alias("avg_rev_lift"),
        F.count(F.lit(1)).alias("rows"),
    )
    bubble = F.least(F.greatest(F.col("rows") * 2, F.lit(BUBBLE_MIN)), F.lit(BUBBLE_MAX)).cast("bigint")
    return agg.withColumn("bubble_size", bubble)


def top_segments(increases: DataFrame, k: int = 15, by: Sequence[str] = ("market", "channel", "device")) -> DataFrame:
    """The k segments with raised bids and the largest positive summed revenue lift."""
    keyed = increases
    for c in by:
        keyed = keyed.where(F.col(c).isNotNull())
    agg = keyed.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum("rev_change_abs").alias("rev_lift"))
    order = [F.col("rev_lift").desc(), *[F.col(c).asc() for c in by]]
    top = agg.where(F.col("rev_lift") > 0).orderBy(*order).limit(k)
    # At most k rows: the window runs over a bounded input.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *by, "rows", "rev_lift")


def segment_lift(aligned: DataFrame, proj: DataFrame, by: str, scenario: bool = False) -> DataFrame:
    """Baseline against projected revenue per segment value, inner-joined, by lift_pct descending."""
    keys = (["scenario"] if scenario else []) + [by]
    base = aligned.where(F.col(by).isNotNull()).groupBy(by).agg(F.sum("revenue").alias("rev"))
    pred = proj.where(F.col(by).isNotNull()).groupBy(*keys).agg(F.sum("rev_pred").alias("rev_pred"))
    joined = pred.join(base, by, "inner")
    lift = F.col("rev_pred") - F.col("rev")
    out = joined.select(
        *keys,
        "rev",
        "rev_pred",
        lift.alias("lift_abs"),
        (F.lit(100.0) * floored_div(lift, "rev")).alias("lift_pct"),
    )
    order = ([F.col("scenario").asc()] if scenario else []) + [F.col("lift_pct").desc(), F.col(by).asc()]
    return out.orderBy(*order)
