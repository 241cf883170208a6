"""Global row positions in a sort order, without sending every row to one task.

`row_number()` over an unpartitioned window moves all rows into a single
partition. Here the rows are range-partitioned on the full sort key (which
ends in a unique key, so even a value shared by a third of the rows is spread
over many partitions), sorted within partitions, and written to the shared
checkpoint folder so that partition contents are fixed. Per-partition counts
(one row per partition) give each partition's offset, and a row's position is
its offset plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.session import checkpoint_root

_PID = "__pid"
_IDX = "__idx"


def _laid_out(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """`df` in `order` over range partitions, stored, with each row's partition and a rising index."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    return laid_out.withColumns({_PID: F.spark_partition_id(), _IDX: F.monotonically_increasing_id()}).checkpoint(eager=True)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """`df` with a 1-based bigint column `name` giving each row's place in `order`.

    `order` must be a total order (end it with a unique key). Needs a
    checkpoint folder on the session's context.
    """
    spark = df.sparkSession
    tagged = _laid_out(df, order, partitions)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"), F.min(_IDX).alias("first")).collect()
    shifts, running = [], 0
    for r in sorted(sizes, key=lambda r: r[_PID]):
        shifts.append((r[_PID], running - r["first"] + 1))
        running += r["n"]
    # One row per partition, so the side is small whatever the number of rows.
    table = F.broadcast(spark.createDataFrame(shifts, f"{_PID} int, __shift bigint"))
    return tagged.join(table, _PID).withColumn(name, F.col(_IDX) + F.col("__shift")).drop(_PID, _IDX, "__shift")


def running_totals(df: DataFrame, order: Sequence[Column], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """`df` with `name`, the sum of the decimal column `value` up to and including each row in `order`.

    `order` must be a total order, as for `global_positions`.
    """
    tagged = _laid_out(df, order, partitions)
    sums = tagged.groupBy(_PID).agg(F.sum(value).alias("total"))
    # One row per partition, so that neither window nor join grows with the rows.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(_PID, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.withColumn(name, F.sum(value).over(within)).join(F.broadcast(sums), _PID)
    return summed.withColumn(name, F.col(name) + F.col("__before")).drop(_PID, _IDX, "__before")
