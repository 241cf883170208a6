"""Readout of the bidding experiment: treatment against control on ratio metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = ("control", "treatment")
#: Metric, numerator and denominator.
METRICS = (
    ("ctr", "clicks", "impressions"),
    ("cpc", "cost", "clicks"),
    ("cvr", "conversions", "clicks"),
    ("roas", "revenue", "cost"),
    ("cpa", "cost", "conversions"),
    ("revenue_per_click", "revenue", "clicks"),
)


def experiment_readout(rows: DataFrame, group: str = "experiment_group") -> DataFrame:
    """One row per metric: both groups' ratio of totals, their difference, its standard error and z.

    The error of a ratio of totals comes from the rows' deviations from it (the
    delta method). Rows missing either measure don't count for that metric, and
    rows of no group don't count at all. Figures that are undefined are null.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(y).cast("double").alias("y"), F.col(x).cast("double").alias("x")) for m, y, x in METRICS])
    long = rows.where(F.col(group).isin(*GROUPS)).select(F.col(group).alias("arm"), F.inline(pairs)).where("y IS NOT NULL AND x IS NOT NULL")
    totals = long.groupBy("metric", "arm").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum_y"), F.sum("x").alias("sum_x"))
    totals = totals.withColumn("ratio", F.expr("try_divide(sum_y, sum_x)"))
    # A row per metric and group, whatever the size of the input.
    deviation = F.col("y") - F.col("ratio") * F.col("x")
    squares = long.join(F.broadcast(totals), ["metric", "arm"]).groupBy("metric", "arm").agg(
        F.first("n").alias("n"), F.first("ratio").alias("ratio"), F.first("sum_x").alias("sum_x"), F.sum(deviation * deviation).alias("squares")
    )
    squares = squares.withColumn("error", F.expr("try_divide(n, n - 1) * try_divide(squares, sum_x * sum_x)"))

    arm = lambda name, c: F.max(F.when(F.col("arm") == name, F.col(c)))
    both = squares.groupBy("metric").agg(*[arm(g, c).alias(f"{g}_{c}") for g in GROUPS for c in ("n", "ratio", "error")])
    names = rows.sparkSession.createDataFrame([(m,) for m, _, _ in METRICS], "metric string")
    both = names.join(both, "metric", "left").withColumn("diff", F.col("treatment_ratio") - F.col("control_ratio"))
    both = both.withColumn("std_error", F.sqrt(F.col("control_error") + F.col("treatment_error")))
    return both.select(
        "metric",
        *[F.coalesce(f"{g}_n", F.lit(0)).cast("long").alias(f"{g}_rows") for g in GROUPS],
        *[F.col(f"{g}_ratio").alias(g) for g in GROUPS],
        "diff",
        "std_error",
        F.expr("try_divide(diff, std_error)").alias("z"),
    )
