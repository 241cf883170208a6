"""Different ads over any period, from small summaries that are stored once per market and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.sources.bid_upload import SEGMENT

#: A sketch has 2 ** SKETCH_SIZE cells; its count has a standard error of about 1.2%, and small counts are exact.
SKETCH_SIZE = 13


def daily_reach(rows: DataFrame) -> DataFrame:
    """One row per market and day with impressions: `ads`, a mergeable sketch of the ads that ran.

    Ads are compared exactly, null being a value of its own. Repeated rows
    change nothing, and a day can be summarised again without the others.
    """
    ad = F.xxhash64(*(part for c in SEGMENT for part in (F.col(c), F.col(c).isNull())))
    return rows.where("date IS NOT NULL AND impressions > 0").groupBy("market", "date").agg(F.hll_sketch_agg(ad, SKETCH_SIZE).alias("ads"))


def active_ads(daily: DataFrame, days: int = 28) -> DataFrame:
    """How many different ads ran in each market in the `days` up to every date that it has a summary for."""
    until = F.sequence("date", F.date_add("date", days - 1))
    counted = daily.select("market", F.explode(until).alias("until"), "date", "ads").groupBy("market", F.col("until").alias("date"))
    found = counted.agg(F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("active_ads"), F.max(F.col("date") == F.col("until")).alias("ran"))
    return found.where("ran").drop("ran")
