"""A table kept by date, of which a new delivery rewrites only the days that it changes.

A refresh writes the changed days whole into a new folder, and then a list that
names the folder of every day. The list makes the refresh count: readers take
the newest complete one, so a stopped refresh changes nothing and is simply
repeated. Files of other days are neither read nor written, and nothing is deleted.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.sources.attempts import latest_attempt, new_attempt

#: The folder name of rows without a date.
NO_DATE = "none"


def stored_days(spark: SparkSession, store: str) -> DataFrame | None:
    """The table's days: date, the version that holds it, and the rows that the last refresh added to it."""
    path = latest_attempt(spark, os.path.join(store, "days"))
    return spark.read.parquet(path) if path else None


def _day(date: str):
    return F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(NO_DATE))


def _rows_of(spark: SparkSession, store: str, days: DataFrame) -> DataFrame:
    """The rows of `days`. Their folders are named in the filter, so that no other file is read."""
    folders = [f"{r.version}/{r.day}" for r in days.select("version", _day("date").alias("day")).collect()]
    files = spark.read.parquet(os.path.join(store, "rows"))
    return files.where(F.concat_ws("/", F.col("version").cast("string"), F.col("day").cast("string")).isin(folders)).drop("version", "day")


def read_rows(spark: SparkSession, store: str) -> DataFrame:
    """The whole table as the last complete refresh left it."""
    days = stored_days(spark, store)
    if days is None:
        raise FileNotFoundError(f"no complete refresh under {store}")
    return _rows_of(spark, store, days)


def refresh(store: str, delivery: DataFrame, key: str = "row_id", date: str = "date") -> None:
    """Add the rows of `delivery` to the table in the folder `store`, writing anew only the days that they fall on.

    Rows whose key the table already holds on their day are left out, so that a
    delivery that comes again changes nothing. Rows without a date make a day
    of their own.
    """
    spark, version = delivery.sparkSession, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    days, before, new = stored_days(spark, store), None, delivery
    if days is not None:
        # One row per day, whatever the size of the delivery.
        touched = delivery.select(F.col(date).alias("date_")).distinct()
        before = _rows_of(spark, store, days.join(touched, F.col("date").eqNullSafe(F.col("date_")), "left_semi"))
        new = delivery.join(before.select(F.col(key).alias("key_")), F.col(key) == F.col("key_"), "left_anti")
    arrived = os.path.join(store, "arrivals", version)
    new.write.parquet(arrived)
    new = spark.read.schema(delivery.schema).parquet(arrived)
    added = new.groupBy(F.col(date).alias("date")).agg(F.count(F.lit(1)).alias("added"))
    if new.isEmpty():
        return
    whole = new
    if before is not None:
        same = F.col(date).eqNullSafe(F.col("date_"))
        whole = new.unionByName(before.join(added.select(F.col("date").alias("date_")), same, "left_semi"))
    # The hint gathers a day's rows in few files and splits large days.
    whole = whole.withColumn("day", _day(date)).hint("rebalance", "day")
    whole.write.partitionBy("day").parquet(os.path.join(store, "rows", f"version={version}"))
    listed = added.withColumn("version", F.lit(version))
    if days is not None:
        others = days.join(added.select(F.col("date").alias("date_")), F.col("date").eqNullSafe(F.col("date_")), "left_anti")
        listed = listed.unionByName(others.withColumn("added", F.lit(0).cast("long")))
    listed.coalesce(1).write.parquet(new_attempt(os.path.join(store, "days")))


def day_report(spark: SparkSession, store: str) -> DataFrame:
    """One row per day of the stored table: its rows and totals, and what the last refresh added and wrote anew."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    sums = read_rows(spark, store).groupBy("date").agg(F.count(F.lit(1)).alias("rows"), *map(total, ("clicks", "cost", "revenue")))
    days = stored_days(spark, store).select(F.col("date").alias("date_"), "added", (F.col("added") > 0).alias("rewritten"))
    return sums.join(days, F.col("date").eqNullSafe(F.col("date_"))).drop("date_")
