"""How clicks followed bids in the past, per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.sources.bid_upload import SEGMENT

PARTS = ("market", "channel", "device")


def measured_elasticity(rows: DataFrame) -> DataFrame:
    """The slope of log clicks on log bid within ads, per market, channel and device, and over all rows.

    Each ad is compared with itself only, so that large and small ads don't
    mix. `elasticity` draws a segment's slope towards the overall one: the less
    certain the slope is against how much the segments differ, the further. A
    segment whose slope or error is unknown takes the overall slope. Rows
    without clicks or bid don't count.

    Only counts, variances and covariances per ad are shuffled.
    """
    x, y = F.log("bid_old"), F.log("clicks")
    varies = F.min("bid_old") != F.max("bid_old")
    ads = rows.where("clicks > 0 AND bid_old > 0").groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies, F.var_pop(x) * F.count(F.lit(1))).otherwise(0.0).alias("xx"),
        F.when(varies, F.covar_pop(x, y) * F.count(F.lit(1))).otherwise(0.0).alias("xy"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("yy"),
    )
    sums = [F.sum("n").alias("rows"), F.count(F.lit(1)).alias("ads"), *(F.sum(c).alias(c) for c in ("xx", "xy", "yy"))]
    # One pass over the ads gives the segments and the whole.
    found = ads.groupingSets([[F.col(c) for c in PARTS], []], *PARTS).agg(*sums, (F.grouping_id() > 0).alias("whole"))
    found = found.withColumn("slope", F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")))
    free = F.col("rows") - F.col("ads") - 1
    left = F.greatest(F.col("yy") - F.col("slope") * F.col("xy"), F.lit(0.0))
    found = found.withColumn("std_error", F.when(F.col("slope").isNotNull() & (free >= 1), F.sqrt(left / free / F.col("xx"))))

    # One row per segment is left. The segments' spread is what their slopes differ by beyond their errors.
    everywhere = Window.partitionBy(F.lit(0))
    overall = F.max(F.when(F.col("whole"), F.col("slope"))).over(everywhere)
    found = found.withColumn("overall", overall)
    known = ~F.col("whole") & (F.col("std_error") > 0)
    weight = F.when(known, 1 / F.col("std_error") ** 2)
    beyond = F.sum(weight * ((F.col("slope") - F.col("overall")) ** 2 - F.col("std_error") ** 2)).over(everywhere) / F.sum(weight).over(everywhere)
    floor = F.max(F.when(F.col("whole"), F.col("std_error") ** 2)).over(everywhere)
    found = found.withColumn("spread", F.greatest(beyond, floor, F.lit(1e-12)))
    share = F.col("std_error") ** 2 / (F.col("std_error") ** 2 + F.col("spread"))
    drawn = F.coalesce(F.col("slope") + share * (F.col("overall") - F.col("slope")), F.col("overall"))
    return found.select(*PARTS, "rows", "ads", "slope", "std_error", drawn.alias("elasticity"))
