"""A model for every zone against the one global model and the weekly baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.metrics import clip_nonnegative, mae
from panelcast.operators.evaluation import time_split
from panelcast.operators.linear import fit_by_series, predict_by_series
from panelcast.plans import common
from panelcast.plans.backtest import backtest_stage
from panelcast.plans.common import TRIPS_JOB, ForecastJob
from panelcast.session import job_dir
from panelcast.sources import store


def store_series_models(train: DataFrame, inputs: list[str], cutoff: str, path: str) -> DataFrame:
    """Fit every series' model and store it with its input order and cutoff; read back."""
    models = fit_by_series(train, inputs).withColumns({"inputs": F.array(*map(F.lit, inputs)), "cutoff": F.lit(cutoff[:10])})
    return train.sparkSession.read.parquet(store.publish(models, path))


def zone_model_backtest(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Each zone's holdout error by the weekly baseline, its own linear model and the global trees, and which is best."""
    inputs = [c for c in job.inputs if c != "series_id"]
    features = common.materialize(common.features(spark, data_dir, job))
    train, test = time_split(features, job.cutoff)
    models = store_series_models(train, inputs, job.cutoff, f"{job_dir(spark, 'zone_model_backtest', data_dir)}/models")
    own = predict_by_series(test, models, inputs).withColumn("prediction", clip_nonnegative("prediction"))
    errors = own.groupBy("series_id").agg(
        mae("demand", job.baseline_col).alias("baseline_mae"), mae("demand", "prediction").alias("zone_model_mae")
    )
    trees = backtest_stage(spark, data_dir, job, features=features).predictions
    errors = errors.join(trees.groupBy("series_id").agg(mae("demand", "model_prediction").alias("global_model_mae")), "series_id")
    least = F.least("baseline_mae", "zone_model_mae", "global_model_mae")
    best = F.when(F.col("baseline_mae") == least, "weekly_baseline").when(F.col("zone_model_mae") == least, "zone_model")
    return errors.withColumn("best_forecast", best.otherwise("global_model"))
