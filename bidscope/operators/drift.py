"""Which model inputs are distributed differently in two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.encoding import feature_roles
from bidscope.operators.ranking import running_totals


def feature_drift(features: DataFrame, before: str = "train", after: str = "test") -> DataFrame:
    """Missing shares and a distance from 0 to 1 for every model input, between two splits of the feature table.

    For texts the distance is half the sum of the differences between the
    values' shares, for numbers the greatest difference between the shares of
    values up to any number. Missing values count in neither. A figure of a side
    without values is null.

    Rows are first counted by value. The running difference between the two
    sides is weighted so that it ends at zero for every input, which lets one
    ordered pass over all inputs serve.
    """
    categorical, numeric = feature_roles(features)
    cells = [(c, "categorical", F.col(c).cast("string"), F.lit(None).cast("double")) for c in categorical]
    cells += [(c, "numeric", F.lit(None).cast("string"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))) for c in numeric]
    names = ("feature", "role", "text", "number")
    each = F.inline(F.array(*(F.struct(*(v.alias(n) for n, v in zip(names, (F.lit(f), F.lit(r), t, x)))) for f, r, t, x in cells)))
    side = lambda name: F.count_if(F.col("split") == name).alias(name)
    values = features.where(F.col("split").isin(before, after)).select("split", each).groupBy(*names).agg(side(before), side(after))

    missing = F.col("text").isNull() & F.col("number").isNull()
    total = lambda c, where=F.lit(True): F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0)).cast("decimal(19,0)")
    sizes = values.groupBy("feature", "role").agg(
        *(total(c).alias(f"{c}_all") for c in (before, after)), *(total(c, ~missing).alias(f"{c}_known") for c in (before, after))
    )
    # One row per input.
    known = values.where(~missing).join(F.broadcast(sizes.drop("role")), "feature")
    gap = F.col(before).cast("decimal(18,0)") * F.col(f"{after}_known") - F.col(after).cast("decimal(18,0)") * F.col(f"{before}_known")
    known = known.withColumn("gap", gap.cast("decimal(38,0)"))
    texts = known.where("role = 'categorical'").groupBy("feature").agg((F.sum(F.abs("gap").cast("double")) / 2).alias("most"))
    summed = running_totals(known.where("role = 'numeric'").select("feature", "number", "gap"), [F.col("feature"), F.col("number")], "gap", "running")
    numbers = summed.groupBy("feature").agg(F.max(F.abs("running")).cast("double").alias("most"))

    both = F.col(f"{before}_known").cast("double") * F.col(f"{after}_known").cast("double")
    absent = lambda c: F.expr(f"try_divide(CAST({c}_all - {c}_known AS DOUBLE), CAST({c}_all AS DOUBLE))").alias(f"{c}_missing")
    inputs = features.sparkSession.createDataFrame([(f, r) for f, r, *_ in cells], "feature string, role string")
    joined = inputs.join(sizes.drop("role"), "feature", "left").join(texts.unionByName(numbers), "feature", "left")
    return joined.select("feature", "role", absent(before), absent(after), F.when(both > 0, F.col("most") / both).alias("distance"))
