"""Bid policy: turn predicted value per click into capped bid changes.

The bid moves by the ratio of predicted to current value per click, limited
to ±20%, and is then held within the platform's own bid limits. The platform
limits win over the ±20% rule, so a bid can move further than 20%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.config import RATIO_HI, RATIO_LO
from bidscope.functions.expressions import clamp, floored_div

RECOMMENDATION_COLUMNS = (
    "row_id",
    "date",
    "market",
    "channel",
    "device",
    "campaign",
    "ad_group",
    "match_type",
    "query_theme",
    "product_category",
    "impressions",
    "clicks",
    "cost",
    "conversions",
    "revenue",
    "value_per_click_current",
    "value_per_click_pred",
    "bid_old",
    "bid_cap_min",
    "bid_cap_max",
    "ratio_capped",
    "bid_new",
    "change_pct",
)


def bid_ratio(df: DataFrame, lo: float = RATIO_LO, hi: float = RATIO_HI) -> DataFrame:
    """`ratio_capped` = clamp(pred / max(current, eps), lo, hi); NULL if either is NULL."""
    ratio = floored_div("value_per_click_pred", "value_per_click_current")
    return df.withColumn("ratio_capped", clamp(ratio, lo, hi))


def apply_bid_caps(df: DataFrame) -> DataFrame:
    """`bid_new` = clamp(bid_old * ratio_capped, bid_cap_min, bid_cap_max), unrounded."""
    proposed = F.col("bid_old") * F.col("ratio_capped")
    return df.withColumn("bid_new", clamp(proposed, F.col("bid_cap_min"), F.col("bid_cap_max")))


def recommendations(scored: DataFrame, key: str = "row_id", extra: Sequence[str] = ()) -> DataFrame:
    """Bid recommendations for scored test rows (`value_per_click_pred` present), with columns `extra` as given.

    `change_pct` = (bid_new - bid_old) / max(bid_old, eps), as a fraction.
    """
    test = scored.where(F.col("split") == "test") if "split" in scored.columns else scored
    recs = (
        test.withColumn("value_per_click_current", F.col("value_per_click"))
        .transform(bid_ratio)
        .transform(apply_bid_caps)
        .withColumn("change_pct", floored_div(F.col("bid_new") - F.col("bid_old"), "bid_old"))
    )
    cols = [key if c == "row_id" else c for c in RECOMMENDATION_COLUMNS]
    return recs.select(*cols, *extra)


def top_bid_changes(recs: DataFrame, k: int = 5) -> DataFrame:
    """The `k` largest and `k` smallest non-NULL `change_pct`, ties by row_id.

    Two top-k scans (each task keeps only its own k best rows).
    """
    cols = ["row_id", "market", "channel", "device", "campaign", "ad_group", "bid_old", "bid_new", "change_pct"]
    valid = recs.where(F.col("change_pct").isNotNull()).select(*cols)
    up = valid.orderBy(F.col("change_pct").desc(), F.col("row_id").asc()).limit(k)
    down = valid.orderBy(F.col("change_pct").asc(), F.col("row_id").asc()).limit(k)

    def ranked(df: DataFrame, direction: str, order) -> DataFrame:
        # At most k rows: the window runs over a bounded input.
        r = F.row_number().over(Window.orderBy(*order)).cast("int")
        return df.select(F.lit(direction).alias("direction"), r.alias("rank"), *cols)

    return ranked(up, "increase", [F.col("change_pct").desc(), F.col("row_id").asc()]).unionByName(
        ranked(down, "decrease", [F.col("change_pct").asc(), F.col("row_id").asc()])
    )


def bid_range(recs: DataFrame) -> DataFrame:
    """One row: counts, range of new bids and of changes, and raised / lowered / unchanged counts."""
    c = F.col("change_pct")
    return recs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("bid_new").alias("rows_with_bid"),
        F.min("bid_new").alias("min_bid_new"),
        F.max("bid_new").alias("max_bid_new"),
        F.min(c).alias("min_change_pct"),
        F.max(c).alias("max_change_pct"),
        F.count_if(c > 0).alias("raised"),
        F.count_if(c < 0).alias("lowered"),
        F.count_if(c == 0).alias("unchanged"),
    )
