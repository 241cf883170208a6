"""Constants of the bid-recommendation method, in one place.

These values define the results: change one and every downstream report
changes with it.
"""

from __future__ import annotations

# Floor used wherever a later stage divides by a quantity that may be zero.
EPS = 1e-6

# Columns that must be present for a snapshot to be kept.
REQUIRED_PRESENT = ("market", "channel", "device", "impressions", "clicks")

# Heavy-tailed measures clipped to their own quantiles, and the quantiles.
CLIP_COLUMNS = ("impressions", "clicks", "cost", "revenue")
CLIP_LO = 0.01
CLIP_HI = 0.99

# Decimal places of the derived metrics.
METRIC_DIGITS = {
    "ctr_calc": 4,
    "cpc_calc": 2,
    "cvr_calc": 4,
    "roas_calc": 2,
    "cpa_calc": 2,
    "value_per_click": 4,
}

# Retail seasons by calendar month: flag name suffix and its months.
SEASON_MONTHS = {
    "BlackFridayWeek": (11,),
    "XmasShippingWindow": (12,),
    "ValentineWindow": (1, 2),
    "MothersDaySeason": (3,),
    "GraduationSeason": (5, 6),
    "SummerLull": (7, 8),
}
SEASON_FLAGS = tuple(f"sf_{name}" for name in SEASON_MONTHS)

# Chronological split: fractions of rows (in date order) ending train and valid.
SPLIT_CUTS = (0.70, 0.85)
SPLITS = ("train", "valid", "test")

# Categorical model inputs named up front; every other string column joins them.
BASE_CATEGORICAL = (
    "market",
    "channel",
    "device",
    "match_type",
    "query_theme",
    "product_category",
    "season_flag",
    "experiment_group",
)
LABELS = ("value_per_click", "roas_calc")

# Columns a cleaned table must have before it is split.
REQUIRED_FOR_SPLIT = (
    ("date",)
    + BASE_CATEGORICAL
    + (
        "impressions",
        "clicks",
        "cost",
        "conversions",
        "revenue",
        "quality_score",
        "bid_old",
        "bid_cap_min",
        "bid_cap_max",
        "target_cpa",
        "target_roas",
        "ctr_calc",
        "cpc_calc",
        "cvr_calc",
        "cpa_calc",
        "is_weekend",
        "month",
        "dow",
    )
    + LABELS
)

# Bid policy: limits on the ratio of predicted to current value per click.
RATIO_LO = 0.8
RATIO_HI = 1.2

# What-if scenario used unless another is named.
DEFAULT_SCENARIO = "optimistic"

# Bid-increase buckets: right-closed bins on these edges, with their labels.
BUCKET_EDGES = (-0.01, 0.05, 0.10, 0.20, 0.35, 0.50, 1.00)
BUCKET_LABELS = ("0–5%", "5–10%", "10–20%", "20–35%", "35–50%", "50%+")

# Trailing window of the daily comparison, in rows.
ROLL_ROWS = 7

# Bubble size of the bid-response chart: twice the row count, clipped.
BUBBLE_MIN = 30
BUBBLE_MAX = 400

# Boosted-tree model of value per click; maxIter is the number of trees.
MODEL_PARAMS = {
    "maxDepth": 6,
    "stepSize": 0.08,
    "maxIter": 400,
    "maxBins": 255,
    "minInstancesPerNode": 20,
    "seed": 42,
}
