"""Shared helpers: intermediate tables and connected components."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.session import run_folder


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """`df` written once to a new folder of the shared checkpoint storage, and read back.

    Later steps start from the files, so a lost executor costs a reread and no
    recomputation, and steps that use the table twice compute it once.
    """
    path = os.path.join(run_folder(df.sparkSession, name), "table")
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of the folder `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph: one row (node, root) per linked node.

    `root` is the smallest node of the component. Alternates two contractions
    until nothing changes: every node points its larger neighbours, then its
    smaller ones, at the smallest node it knows. The number of rows never
    grows, and the passes are about the logarithm of the longest path. Only a
    count and a checksum reach the driver. Links with a null end and links of a
    node to itself are ignored.
    """
    big, small = F.greatest(left, right), F.least(left, right)
    now = links.where(F.col(left) != F.col(right)).select(big.alias("node"), small.alias("root")).distinct()
    now, before = stored(now, "links"), None
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        up = both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        up = up.where("node != root").distinct()
        low = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        now = stored(down.unionByName(low.withColumnRenamed("low", "root")).distinct(), "links")
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == before:
            return now
        before = mark
