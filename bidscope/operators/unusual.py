"""Days on which a segment did far better or worse than on the same weekday before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.expressions import round_half_even

PARTS = ("market", "channel", "device")
MEASURES = ("cost", "revenue", "conversions")
WEEKS = 8
#: Median absolute deviations of normally distributed values times this give their standard deviation.
TO_DEVIATION = 1.4826
LIMIT = 3.5


def segment_days(rows: DataFrame) -> DataFrame:
    """Totals of every segment and day with rows; rows without a date are left out."""
    totals = [round_half_even(F.coalesce(F.sum(c), F.lit(0)), 6).alias(c) for c in MEASURES]
    return rows.where("date IS NOT NULL").groupBy(*PARTS, "date").agg(*totals)


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(WEEKS // 2 - 1)) + F.get(ordered, F.lit(WEEKS // 2))) / 2


def unusual_days(days: DataFrame) -> DataFrame:
    """Segment, day and measure whose total is over 3.5 robust deviations from the same weekday's 8 weeks before.

    `days` has one row per segment and day with rows, as `segment_days` gives
    them. A segment's other days from its first to the table's last count as 0,
    so that a segment that fell silent is found. Only totals are compared, and
    a later day never changes an earlier result.
    """
    last = days.agg(F.max("date")).first()[0]
    spans = days.groupBy(*PARTS).agg(F.min("date").alias("from"))
    dense = spans.select(*PARTS, F.explode(F.sequence("from", F.lit(last).cast("date"))).alias("date"))
    totals = dense.join(days, [*PARTS, "date"], "left").fillna(0.0, list(MEASURES))
    # At most one row per day and segment.
    over = Window.partitionBy(*PARTS).orderBy("date")
    past = {f"{c}_past": F.array(*(F.lag(c, 7 * k).over(over) for k in range(1, WEEKS + 1))) for c in MEASURES}
    whole = totals.withColumns(past).withColumn("weeks_back", F.lag("date", 7 * WEEKS).over(over)).where("weeks_back IS NOT NULL")
    each = F.inline(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"), F.col(f"{c}_past").alias("past")) for c in MEASURES)))
    scored = whole.select(*PARTS, "date", each).withColumn("expected", _median(F.col("past")))
    scored = scored.withColumn("spread", _median(F.transform("past", lambda v: F.abs(v - F.col("expected"))))).where("spread > 0")
    scored = scored.withColumn("score", (F.col("value") - F.col("expected")) / (TO_DEVIATION * F.col("spread")))
    return scored.where(F.abs("score") > LIMIT).select(*PARTS, "date", "measure", "value", "expected", "score")
