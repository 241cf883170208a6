"""The value-per-click model: boosted regression trees in an MLlib pipeline.

Preprocessing lives inside the pipeline, so a saved model scores new rows
exactly as it scored the validation rows: categorical NULLs become their own
category, numeric NULLs become 0, categories are one-hot encoded against the
training categories (an unseen value gives all zeros), and numerics pass
through unscaled. `boosting.py` fits the trees across executors, from one number
per row and column instead of one indicator per category.

Every labelled train row is fitted, and the number of trees is the parameter
`maxIter`. Categories are kept whole: the driver holds one string per distinct
training value of each categorical column.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.config import MODEL_PARAMS
from bidscope.operators.boosting import fit_trees
from bidscope.operators.encoding import feature_roles
from bidscope.operators.standin import regression_metrics
from bidscope.session import checkpoint_root

LABEL = "value_per_click"
PREDICTION = "value_per_click_pred"
NULL_CATEGORY = "\u0000null"


@dataclass
class FittedModel:
    model: PipelineModel
    categorical: list[str]
    numeric: list[str]
    metrics: dict
    #: The clipping bounds of the rows it was fitted on, by column, for cleaning new rows alike.
    bounds: Mapping[str, Sequence[float | None]] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """`df` with `value_per_click_pred` added (labels unused)."""
        scored = self.model.transform(df)
        return scored.select(*df.columns, PREDICTION)

    def feature_names(self) -> list[str]:
        """Names of the assembled features: `column=value` per indicator, then numerics."""
        indexer = self.model.stages[1]
        names = []
        for col, labels in zip(self.categorical, indexer.labelsArray):
            names += [f"{col}={'' if lab == NULL_CATEGORY else lab}" for lab in labels]
        return names + list(self.numeric)

    def importances(self) -> list[tuple[str, float]]:
        gbt = self.model.stages[-1]
        values = gbt.featureImportances.toArray().tolist()
        return list(zip(self.feature_names(), values))


def _prepare_sql(categorical: Sequence[str], numeric: Sequence[str]) -> str:
    cats = [f"coalesce(CAST(`{c}` AS STRING), '{NULL_CATEGORY}') AS `__cat_{c}`" for c in categorical]
    nums = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0D), 0D) AS `__num_{c}`" for c in numeric]
    return f"SELECT *, {', '.join(cats + nums)} FROM __THIS__"


def encoding_pipeline(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    """From the feature table to the vector of indicators and numbers that the trees read."""
    prep = SQLTransformer(statement=_prepare_sql(categorical, numeric))
    stages = [prep]
    indexed = [f"__idx_{c}" for c in categorical]
    encoded = [f"__ohe_{c}" for c in categorical]
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=[f"__cat_{c}" for c in categorical],
                outputCols=indexed,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True))
    stages.append(VectorAssembler(inputCols=encoded + [f"__num_{c}" for c in numeric], outputCol="__features"))
    return Pipeline(stages=stages)


def _fit_pipeline(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], params: Mapping) -> PipelineModel:
    encoding = encoding_pipeline(categorical, numeric).fit(train)
    labels = [len(found) for found in encoding.stages[1].labelsArray] if categorical else []
    # The indices are enough to fit on, so the vectors are not formed.
    indexed = PipelineModel(encoding.stages[: 2 if categorical else 1]).transform(train)
    rows = indexed.select(*(f"__idx_{c}" for c in categorical), *(f"__num_{c}" for c in numeric), LABEL)
    trees = fit_trees(rows, labels, params, {"featuresCol": "__features", "labelCol": LABEL, "predictionCol": PREDICTION})
    return PipelineModel([*encoding.stages, trees])


def fit_vpc_model(features: DataFrame, params: Mapping | None = None) -> FittedModel:
    """Fit on train rows with a label; report MAE and R² on valid rows and a mean baseline.

    `features` is the prepared split table (key, split, features, labels).
    """
    params = {**MODEL_PARAMS, **(params or {})}
    checkpoint_root(features.sparkSession)
    categorical, numeric = feature_roles(features)
    labelled = features.where(F.col(LABEL).isNotNull())
    # Every level of every tree reads the train rows, so they are dealt evenly to all cores once.
    parts = features.sparkSession.sparkContext.defaultParallelism
    train = labelled.where(F.col("split") == "train").repartition(parts).persist()
    model = _fit_pipeline(train, categorical, numeric, params)
    fitted = FittedModel(model, categorical, numeric, {})
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
    train.unpersist()
    scored = fitted.predict(labelled.where(F.col("split") == "valid"))
    m = regression_metrics(scored, mean=stats["mean"]).first()
    fitted.metrics = {
        "train_rows": int(stats["n"]),
        "valid_rows": int(m["rows"]),
        "mae": m["mae"],
        "r2": m["r2"],
        "baseline_mae": m["baseline_mae"],
        "trees": len(model.stages[-1].trees),
    }
    return fitted


def metrics_frame(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    m = fitted.metrics
    return spark.createDataFrame(
        [(m["train_rows"], m["valid_rows"], m["mae"], m["r2"], m["baseline_mae"])],
        "train_rows bigint, valid_rows bigint, mae double, r2 double, baseline_mae double",
    )


def importances_frame(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """One row per encoded feature: importance, and rank (1 = most important, ties by name)."""
    pairs = sorted(fitted.importances(), key=lambda p: (-p[1], p[0]))
    rows = [(name, float(v), i + 1) for i, (name, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def save_model(spark: SparkSession, fitted: FittedModel, path: str) -> None:
    """Store the fitted pipeline and, beside it, its roles, metrics and clipping bounds as JSON, in a new folder."""
    fitted.model.write().save(os.path.join(path, "pipeline"))
    meta = {"categorical": fitted.categorical, "numeric": fitted.numeric, "metrics": fitted.metrics, "bounds": dict(fitted.bounds)}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(os.path.join(path, "meta"))


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Load what `save_model` stored."""
    model = PipelineModel.read().session(spark).load(os.path.join(path, "pipeline"))
    meta = json.loads(spark.read.text(os.path.join(path, "meta")).collect()[0][0])
    return FittedModel(model, meta["categorical"], meta["numeric"], meta["metrics"], meta["bounds"])
