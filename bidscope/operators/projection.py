"""What-if projection of recommended bids under a scenario.

Closed-form column expressions, no random draws or state. With
r = bid_new / max(bid_old, eps): clicks scale with r to the power of the
scenario's elasticity, cost scales with r alone (the extra clicks are not
charged), revenue is projected clicks times predicted value per click times
the scenario's bonus, and conversions follow the row's conversion rate times
its bonus. The projected lift is therefore an assumption, not a measurement:
the optimistic scenario raises revenue by 15% even where no bid changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.config import BUCKET_EDGES, BUCKET_LABELS, DEFAULT_SCENARIO
from bidscope.functions.expressions import bucketize, floored_div, nan_to_null, zero_if_missing

MAX_SCENARIOS = 1_000
PROJECTED_INPUTS = ("clicks", "cost", "conversions", "revenue", "bid_old", "bid_new", "value_per_click_pred")
PROJECTED = ("clicks_pred", "cost_pred", "rev_pred", "conv_pred", "roas_pred")


@dataclass(frozen=True)
class Scenario:
    name: str
    elasticity: float
    vpc_bonus: float
    cvr_bonus: float


def load_scenarios(scenarios: DataFrame) -> list[Scenario]:
    """All scenario rows, checked to be few and uniquely named."""
    rows = scenarios.select("scenario", "elasticity", "vpc_bonus", "cvr_bonus").limit(MAX_SCENARIOS + 1).collect()
    if len(rows) > MAX_SCENARIOS:
        raise ValueError(f"more than {MAX_SCENARIOS} scenarios")
    names = [r["scenario"] for r in rows]
    if len(set(names)) != len(names):
        raise ValueError("scenario names must be unique")
    return [Scenario(r["scenario"], float(r["elasticity"]), float(r["vpc_bonus"]), float(r["cvr_bonus"])) for r in rows]


def get_scenario(scenarios: DataFrame, name: str = DEFAULT_SCENARIO) -> Scenario:
    """The scenario called `name`; an unknown name is an error."""
    rows = (
        scenarios.where(F.col("scenario") == F.lit(name))
        .select("scenario", "elasticity", "vpc_bonus", "cvr_bonus")
        .limit(2)
        .collect()
    )
    if not rows:
        raise ValueError(f"unknown scenario: {name!r}")
    if len(rows) > 1:
        raise ValueError(f"scenario {name!r} is defined twice")
    r = rows[0]
    return Scenario(r["scenario"], float(r["elasticity"]), float(r["vpc_bonus"]), float(r["cvr_bonus"]))


def _projected(elasticity: Column, vpc_bonus: Column, cvr_bonus: Column) -> dict[str, Column]:
    r = floored_div("bid_new", "bid_old")
    clicks_pred = F.col("clicks") * nan_to_null(F.pow(r, elasticity))
    rev_pred = clicks_pred * F.col("value_per_click_pred") * vpc_bonus
    cost_pred = F.col("cost") * r
    conv_pred = clicks_pred * floored_div("conversions", "clicks") * cvr_bonus
    return {
        "clicks_pred": clicks_pred,
        "cost_pred": cost_pred,
        "rev_pred": rev_pred,
        "conv_pred": conv_pred,
    }


def _with_projection(coerced: DataFrame, elasticity: Column, vpc_bonus: Column, cvr_bonus: Column) -> DataFrame:
    out = coerced.withColumns(_projected(elasticity, vpc_bonus, cvr_bonus))
    return out.withColumn("roas_pred", floored_div("rev_pred", "cost_pred"))


def coerce_inputs(recs: DataFrame) -> DataFrame:
    """Projection inputs as doubles, with missing values as 0."""
    return recs.withColumns({c: zero_if_missing(c) for c in PROJECTED_INPUTS})


def project_outcomes(recs: DataFrame, scenario: Scenario, key: str = "row_id", extra: Sequence[str] = ()) -> DataFrame:
    """One row per recommendation: key, date and segment, coerced inputs, five projections, and columns `extra` as given."""
    coerced = coerce_inputs(recs)
    out = _with_projection(coerced, F.lit(scenario.elasticity), F.lit(scenario.vpc_bonus), F.lit(scenario.cvr_bonus))
    return out.select(key, "date", "market", "channel", "device", *PROJECTED_INPUTS, *PROJECTED, *extra)


def project_all_scenarios(recs: DataFrame, scenarios: list[Scenario], key: str = "row_id") -> DataFrame:
    """Every recommendation under every scenario, side by side.

    The few scenarios become a literal array that each row explodes, so the
    product is formed row by row without a join.
    """
    if not scenarios:
        raise ValueError("no scenarios")
    arr = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("scenario"),
                F.lit(s.elasticity).alias("elasticity"),
                F.lit(s.vpc_bonus).alias("vpc_bonus"),
                F.lit(s.cvr_bonus).alias("cvr_bonus"),
            )
            for s in scenarios
        ]
    )
    coerced = coerce_inputs(recs).withColumn("__s", F.explode(arr))
    out = _with_projection(coerced, F.col("__s.elasticity"), F.col("__s.vpc_bonus"), F.col("__s.cvr_bonus"))
    return out.select(
        F.col("__s.scenario").alias("scenario"), key, "date", "market", "channel", "device", *PROJECTED_INPUTS, *PROJECTED
    )


def row_deltas(proj: DataFrame, key: str = "row_id") -> DataFrame:
    """Bid change and projected revenue change per projected row, as fractions."""
    extra = ["scenario"] if "scenario" in proj.columns else []
    return proj.select(
        *extra,
        key,
        "market",
        "channel",
        "device",
        (floored_div("bid_new", "bid_old") - F.lit(1.0)).alias("bid_change_pct"),
        (F.col("rev_pred") - F.col("revenue")).alias("rev_change_abs"),
        floored_div(F.col("rev_pred") - F.col("revenue"), "revenue").alias("rev_change_pct"),
    )


def bid_increases(deltas: DataFrame) -> DataFrame:
    """Rows whose bid was raised (bid_change_pct > 0)."""
    return deltas.where(F.col("bid_change_pct") > 0)


def bid_buckets(increases: DataFrame, edges=BUCKET_EDGES, labels=BUCKET_LABELS) -> DataFrame:
    """Add the right-closed bid-increase bucket and its order (NULL above the last edge)."""
    label, order = bucketize("bid_change_pct", edges, labels)
    return increases.withColumns({"bid_bucket": label, "bucket_order": order})


def bid_revenue_points(deltas: DataFrame, key: str = "row_id") -> DataFrame:
    """The scatter of bid change (in percent) against revenue change."""
    return deltas.select(key, (F.lit(100.0) * F.col("bid_change_pct")).alias("bid_change_pct_x100"), "rev_change_abs")

