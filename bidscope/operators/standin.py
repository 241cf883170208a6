"""A deterministic stand-in for the value-per-click model, and regression metrics.

The stand-in predicts each row's value per click by the mean over train rows
of its (market, channel, device) segment, or by the overall train mean for an
unseen segment. Means are computed from integers of 1e-4 units, so the result
does not depend on the order in which rows are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.session import checkpoint_root

SEGMENT = ("market", "channel", "device")
_UNITS = 1e4


def _vpc_mean(rows, units):
    return F.when(rows > 0, units / rows / F.lit(_UNITS))


def segment_train_vpc(split_df: DataFrame) -> DataFrame:
    """Per segment of train rows with a value per click: rows and mean; plus one
    row with NULL keys holding the overall train mean. Both come from one scan."""
    train = split_df.where((F.col("split") == "train") & F.col("value_per_click").isNotNull())
    units = F.sum(F.rint(F.col("value_per_click") * _UNITS).cast("bigint"))
    keys = [F.col(c) for c in SEGMENT]
    totals = train.groupingSets([keys, []], *keys).agg(
        F.count(F.lit(1)).alias("rows"), units.alias("units"), F.grouping_id().alias("level")
    )
    overall = F.col("level") > 0
    named = F.col("market").isNotNull() & F.col("channel").isNotNull() & F.col("device").isNotNull()
    return totals.where(overall | named).select(*SEGMENT, "rows", _vpc_mean(F.col("rows"), F.col("units")).alias("vpc_mean"))


def standin_predictions(split_df: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Valid and test rows with `value_per_click_pred` from the segment means.

    The means are written to the checkpoint folder, so the train rows are read once.
    """
    checkpoint_root(split_df.sparkSession)
    segments = (segment_train_vpc(split_df) if segments is None else segments).checkpoint()
    known = segments.where(F.col("market").isNotNull())
    overall_rows = segments.where(F.col("market").isNull()).select("vpc_mean").limit(2).collect()
    overall = overall_rows[0]["vpc_mean"] if overall_rows else None
    scored = split_df.where(F.col("split").isin("valid", "test"))
    joined = scored.join(known.select(*SEGMENT, F.col("vpc_mean").alias("__seg")), list(SEGMENT), "left")
    pred = F.coalesce(F.col("__seg"), F.lit(overall).cast("double"))
    return joined.withColumn("value_per_click_pred", pred).drop("__seg")


def regression_metrics(
    df: DataFrame, label: str = "value_per_click", pred: str = "value_per_click_pred", mean: float | None = None
) -> DataFrame:
    """One row: rows, MAE and R² over rows with both label and prediction.

    R² = 1 - SSE / SST, with SST from the population variance; NULL when
    SST is 0 or there are no rows. With `mean`, a fourth column `baseline_mae`
    gives the error of always predicting it.
    """
    y, p = F.col(label), F.col(pred)
    both = df.where(y.isNotNull() & p.isNotNull())
    agg = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(y - F.lit(mean))).alias("baseline_mae"),
    )
    return agg.select(
        "rows",
        "mae",
        F.when((F.col("rows") > 0) & (F.col("sst") > 0), F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
        *([] if mean is None else ["baseline_mae"]),
    )
