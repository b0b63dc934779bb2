"""One global boosted-tree forecaster over all series, on MLlib.

The model is a ``Pipeline`` of ``VectorAssembler`` and ``GBTRegressor``
(squared loss); text keys enter by their numbers (see ``operators.keys``).  Trees
are grown with MLlib's distributed histograms, so training scales with the
cluster; the fitted pipeline scores test rows in batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.metrics import clip_nonnegative


@dataclass(frozen=True)
class BoostedTreeSettings:
    """Gradient-boosting settings with the forecaster's defaults.

    ``learning_rate`` is the shrinkage applied to each tree's fit of the
    residual.  MLlib's squared loss fits each tree to twice the residual, so
    its ``stepSize`` is half the learning rate.  Row and feature sampling
    are 0.8; MLlib samples features per node rather than per tree.

    Node ids are not cached by default: on a training table of around a
    hundred thousand rows, updating that cache at every level cost more
    than routing rows through the trees again (30 trees: 36 s against 21 s
    on 8 cores).  Turn it on for very deep trees over large tables.
    Checkpoints every ``checkpoint_interval`` trees keep the lineage short.
    """

    trees: int = 350
    max_depth: int = 8
    learning_rate: float = 0.05
    min_rows_per_leaf: int = 5
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    max_bins: int = 256
    checkpoint_interval: int = 10
    cache_node_ids: bool = False

    def with_(self, **kw) -> "BoostedTreeSettings":
        return replace(self, **kw)

    def regressor(self, features_col: str = "features", label_col: str = "label") -> GBTRegressor:
        return GBTRegressor(
            featuresCol=features_col,
            labelCol=label_col,
            predictionCol="raw_prediction",
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2.0,
            minInstancesPerNode=self.min_rows_per_leaf,
            subsamplingRate=self.row_sample,
            featureSubsetStrategy=str(self.feature_sample),
            seed=self.seed,
            maxBins=self.max_bins,
            checkpointInterval=self.checkpoint_interval,
            cacheNodeIds=self.cache_node_ids,
        )


def key_code_column(key: str = "series_id") -> str:
    return f"{key}_code"


def forecaster(
    inputs: Sequence[str],
    settings: BoostedTreeSettings,
    string_key: str | None = None,
) -> Pipeline:
    """The unfitted pipeline; in place of ``string_key`` its number is an input, split like any other."""
    cols = [key_code_column(c) if c == string_key else c for c in inputs]
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, settings.regressor()])


def with_label(df: DataFrame, label: str = "demand") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def fit_forecaster(
    train: DataFrame,
    inputs: Sequence[str],
    settings: BoostedTreeSettings = BoostedTreeSettings(),
    label: str = "demand",
    string_key: str | None = None,
) -> PipelineModel:
    """Fit one global model over all series' training rows."""
    pipe = forecaster(inputs, settings, string_key=string_key)
    return pipe.fit(with_label(train, label))


def predict(model: PipelineModel, rows: DataFrame, out: str = "model_prediction") -> DataFrame:
    """Score rows in batch; forecasts below 0 become 0."""
    scored = model.transform(rows)
    return scored.withColumn(out, clip_nonnegative("raw_prediction")).drop(
        "features", "raw_prediction", *[c for c in scored.columns if c.endswith("_code")]
    )


def tree_model(model: PipelineModel) -> GBTRegressionModel:
    return model.stages[-1]


def input_names(model: PipelineModel) -> list[str]:
    """Model inputs in order, with a key's number reported under the key's name."""
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][0]
    return [c[: -len("_code")] if c.endswith("_code") else c for c in assembler.getInputCols()]


IMPORTANCE_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]
)


def feature_importance(spark: SparkSession, model: PipelineModel, ascending: bool = False) -> DataFrame:
    """One row per input: its share of the trees' total impurity reduction, ranked.

    The importance vector has one entry per input, so this table is as
    small as the input list.
    """
    names = input_names(model)
    values = tree_model(model).featureImportances.toArray().tolist()
    df = spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], IMPORTANCE_SCHEMA)
    return rank_features(df, ascending)


def rank_features(importance: DataFrame, ascending: bool = False) -> DataFrame:
    """Order by importance (descending for the file, ascending for a bar chart), ties by name."""
    imp = F.asc("importance") if ascending else F.desc("importance")
    return importance.orderBy(imp, F.asc("feature"))
