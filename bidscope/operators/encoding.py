"""Model inputs: which columns are categorical or numeric, and one-hot encoding
against the categories seen in training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.config import BASE_CATEGORICAL, LABELS

EXCLUDED = ("row_id", "split", "date") + LABELS


def feature_roles(features: DataFrame, excluded: Sequence[str] = EXCLUDED) -> tuple[list[str], list[str]]:
    """(categorical, numeric) input columns, each listed once, in table order.

    Categorical: the named base columns plus every other string column.
    Numeric: everything else that is not excluded.
    """
    cats, nums = [], []
    for f in features.schema.fields:
        if f.name in excluded:
            continue
        if f.name in BASE_CATEGORICAL or isinstance(f.dataType, T.StringType):
            cats.append(f.name)
        else:
            nums.append(f.name)
    return cats, nums


def feature_roles_frame(spark: SparkSession, features: DataFrame, excluded: Sequence[str] = EXCLUDED) -> DataFrame:
    """One row per column of `features`: its role (categorical, numeric or excluded)."""
    cats, nums = feature_roles(features, excluded)
    rows = []
    for c in features.columns:
        role = "categorical" if c in cats else "numeric" if c in nums else "excluded"
        rows.append((c, role))
    return spark.createDataFrame(rows, "column string, role string")


def _long_form(features: DataFrame, cats: Sequence[str], key: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in cats])
    return features.select(key, "split", F.inline(pairs))


def one_hot_pairs(features: DataFrame, cats: Sequence[str], key: str = "row_id") -> DataFrame:
    """(key, split, feature, category) for every indicator that is 1.

    Categories are the distinct values of each feature among train rows,
    compared exactly; NULL is a category if a train row has it. A value not
    seen in train gives no pair (all zeros).
    """
    if not cats:
        return features.sparkSession.createDataFrame([], f"{key} bigint, split string, feature string, category string")
    long = _long_form(features, cats, key).withColumns(
        {"__isnull": F.col("category").isNull(), "__value": F.coalesce("category", F.lit(""))}
    )
    seen = long.where(F.col("split") == "train").select("feature", "__isnull", "__value").distinct()
    matched = long.join(seen, ["feature", "__isnull", "__value"], "left_semi")
    return matched.select(key, "split", "feature", "category")
