"""Cleaning and feature engineering of raw snapshots.

The order matters and is kept: clicks are repaired, incomplete rows dropped,
metrics and the target derived from the unclipped values, calendar columns
added, and only then are the heavy-tailed measures clipped. Ratios therefore
cannot be recomputed from the clipped columns of the cleaned table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.config import CLIP_COLUMNS, CLIP_HI, CLIP_LO, METRIC_DIGITS, REQUIRED_PRESENT, SEASON_FLAGS
from bidscope.functions.calendar import add_calendar, add_season_flags
from bidscope.functions.expressions import round_half_even, safe_div
from bidscope.operators.quantiles import approx_quantiles, exact_quantiles
from bidscope.sources.snapshots import SNAPSHOT_COLUMNS

METRIC_COLUMNS = tuple(METRIC_DIGITS)
CALENDAR_COLUMNS = ("dow", "is_weekend", "month") + SEASON_FLAGS


def clicks_exceed_impressions() -> Column:
    """True where both counts are present and clicks exceed impressions."""
    return F.col("clicks").isNotNull() & F.col("impressions").isNotNull() & (F.col("clicks") > F.col("impressions"))


def is_complete(columns: Sequence[str] = REQUIRED_PRESENT) -> Column:
    """True where every column of `columns` is non-NULL (empty text counts as present)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def quality_counts(raw: DataFrame) -> DataFrame:
    """One row: rows loaded, rows with clicks > impressions (before any drop), rows kept.

    Repair never creates or removes a NULL, so completeness can be read off the
    raw columns; everything is one aggregation.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(clicks_exceed_impressions()).alias("clicks_gt_impressions"),
        F.count_if(is_complete()).alias("rows_kept"),
    )


def repair_clicks(df: DataFrame, flag: str | None = None) -> DataFrame:
    """Where clicks > impressions set clicks = impressions; a NULL on either side changes nothing.

    With `flag`, also add a boolean column of that name marking repaired rows.
    """
    bad = clicks_exceed_impressions()
    cols = {"clicks": F.when(bad, F.col("impressions")).otherwise(F.col("clicks"))}
    if flag:
        cols[flag] = bad
    return df.withColumns(cols)


def drop_incomplete(df: DataFrame, subset: Sequence[str] = REQUIRED_PRESENT) -> DataFrame:
    """Drop rows NULL in any of `subset`; other NULLs keep the row."""
    return df.where(is_complete(subset))


def add_metrics(df: DataFrame) -> DataFrame:
    """Add CTR, CPC, CVR, ROAS, CPA and the smoothed value per click (the model target).

    Undefined ratios are 0; `value_per_click` = (revenue + 1) / (clicks + 1) is
    NULL only where revenue is NULL. Rounded half to even as configured.
    """
    d = METRIC_DIGITS
    vpc = F.try_divide(F.col("revenue") + F.lit(1.0), F.col("clicks").cast("double") + F.lit(1.0))
    return df.withColumns(
        {
            "ctr_calc": round_half_even(safe_div("clicks", "impressions"), d["ctr_calc"]),
            "cpc_calc": round_half_even(safe_div("cost", "clicks"), d["cpc_calc"]),
            "cvr_calc": round_half_even(safe_div("conversions", "clicks"), d["cvr_calc"]),
            "roas_calc": round_half_even(safe_div("revenue", "cost"), d["roas_calc"]),
            "cpa_calc": round_half_even(safe_div("cost", "conversions"), d["cpa_calc"]),
            "value_per_click": round_half_even(vpc, d["value_per_click"]),
        }
    )


def enrich(raw: DataFrame) -> DataFrame:
    """Repair, drop, metrics, calendar and season flags: every row-local cleaning step.

    Narrow only (no shuffle, no aggregate), so it serves batch and streaming alike.
    """
    return raw.transform(repair_clicks).transform(drop_incomplete).transform(add_metrics).transform(
        add_calendar
    ).transform(add_season_flags)


@dataclass(frozen=True)
class ClipBounds:
    """Per-column clipping bounds; `None` where a column has no non-NULL value."""

    bounds: Mapping[str, tuple[float | None, float | None]]

    def to_rows(self) -> list[tuple[str, float | None, float | None]]:
        return [(c, lo, hi) for c, (lo, hi) in self.bounds.items()]


def clip_bounds(
    df: DataFrame,
    columns: Sequence[str] = CLIP_COLUMNS,
    lo: float = CLIP_LO,
    hi: float = CLIP_HI,
    exact: bool = True,
) -> ClipBounds:
    """Each column's `lo` and `hi` quantiles of its non-NULL values.

    Exact (linear interpolation at position q * (n - 1)) by default, through
    distributed rank selection; `exact=False` takes a count and one `percentile_approx`
    pass, for inputs where even that is too much.
    """
    present = [c for c in columns if c in df.columns]
    cols = {c: F.col(c) for c in present}
    q = exact_quantiles(df, cols, [lo, hi]) if exact else approx_quantiles(df, cols, [lo, hi])
    return ClipBounds({c: (q[c][0], q[c][1]) for c in present})


def bounds_frame(spark, bounds: ClipBounds) -> DataFrame:
    """The bounds as a small table: column, lo, hi."""
    return spark.createDataFrame(bounds.to_rows(), "column string, lo double, hi double")


def winsorize(df: DataFrame, bounds: ClipBounds) -> DataFrame:
    """Clip each bounded column to [lo, hi] as a double; NULL stays NULL.

    The bounds are literals in the plan, so clipping is a narrow projection.
    """
    cols = {}
    for c, (lo, hi) in bounds.bounds.items():
        v = F.col(c).cast("double")
        if lo is not None:
            v = F.when(v < F.lit(lo), F.lit(lo)).otherwise(v)
        if hi is not None:
            v = F.when(v > F.lit(hi), F.lit(hi)).otherwise(v)
        cols[c] = v
    return df.withColumns(cols)


def cleaned_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Output order of the cleaned table: key, snapshot columns, metrics, calendar, extras."""
    known = list(key) + list(SNAPSHOT_COLUMNS) + list(METRIC_COLUMNS) + list(CALENDAR_COLUMNS)
    return known + [c for c in df.columns if c not in known]


def clean_and_engineer(
    raw: DataFrame,
    key: Sequence[str] = ("row_id",),
    exact: bool = True,
    bounds: ClipBounds | None = None,
) -> tuple[DataFrame, ClipBounds]:
    """The cleaned table and the clipping bounds fitted on it.

    Re-deliveries are separate rows and count in the quantiles. Pass `bounds`
    to clip with bounds fitted elsewhere (for example on the train split only).
    """
    enriched = enrich(raw)
    if bounds is None:
        bounds = clip_bounds(enriched, exact=exact)
    cleaned = winsorize(enriched, bounds)
    return cleaned.select(*cleaned_columns(cleaned, key)), bounds
