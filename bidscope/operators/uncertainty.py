"""Chance in the projected revenue lift, from resampled rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows are summed into this many lots per group, dealt by a hash of their id, and whole lots are drawn.
LOTS = 8192
SAMPLES = 2000
INTERVAL = (0.025, 0.975)
LEAST_REVENUE = 1e-6


def _lift(projected, actual):
    return 100 * (projected - actual) / np.maximum(actual, LEAST_REVENUE)


def _interval(group: pa.Table) -> pa.Table:
    """For applyInArrow over the lots of one group: its lift and the quantiles over all samples."""
    group = group.sort_by("lot")
    sums = np.stack([group[c].to_numpy() for c in ("projected", "actual")], axis=1)
    drawn, random = np.zeros((SAMPLES, 2)), np.random.default_rng(7)
    for at in range(0, len(sums), 256):
        part = sums[at : at + 256]
        drawn += random.poisson(1.0, (SAMPLES, len(part))) @ part
    total = sums.sum(axis=0)
    low, high = np.quantile(_lift(*drawn.T), INTERVAL)
    rows = int(group["rows"].to_numpy().sum())
    values = {"rows": rows, "lift_pct": float(_lift(*total)), "lower": float(low), "upper": float(high)}
    return pa.table({"market": group["market"].slice(0, 1), **{k: [v] for k, v in values.items()}})


def lift_interval(projection: DataFrame) -> DataFrame:
    """Projected revenue lift in percent per market, and over all rows (market null), with a 95% interval.

    The interval covers chance among the rows only: how the lift would vary if
    others of their kind had been delivered. Each sample counts every lot of
    rows a random number of times, once on average. The draws are fixed by the
    rows' ids, so equal rows give equal intervals in any order. However many
    rows there are, a group is resampled from a fixed number of sums.
    """
    lot = F.pmod(F.xxhash64("row_id"), F.lit(LOTS)).alias("lot")
    sums = [F.count(F.lit(1)).alias("rows"), F.sum("rev_pred").alias("projected"), F.sum("revenue").alias("actual")]
    lots = projection.groupBy("market", lot).agg(*sums)
    whole = lots.groupBy("lot").agg(*(F.sum(c).alias(c) for c in ("rows", "projected", "actual")))
    both = lots.withColumn("whole", F.lit(False)).unionByName(whole.withColumns({"market": F.lit(None).cast("string"), "whole": F.lit(True)}))
    return both.groupBy("market", "whole").applyInArrow(_interval, "market string, rows long, lift_pct double, lower double, upper double")
