"""Global positions against a driver-side sort."""

import random

from pyspark.sql import functions as F

from bidscope.operators.ranking import global_positions


def test_positions_follow_the_order_with_a_hot_value(spark):
    rng = random.Random(3)
    rows = [(i, 0.2 if i % 3 == 0 else (None if i % 11 == 0 else rng.random())) for i in range(600)]
    df = spark.createDataFrame(rows, "row_id bigint, change_pct double").repartition(5)
    out = global_positions(df, [F.col("change_pct").desc_nulls_last(), F.col("row_id").asc()], partitions=6)
    got = {r.row_id: r.position for r in out.collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
