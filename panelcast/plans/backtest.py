"""Backtest: one global boosted-tree forecaster against the weekly baseline.

The feature table is checkpointed once (it feeds the split counts, the fit,
the scoring and the metrics), the model is fitted on rows before the cutoff
and scores every row from it on.  Forecasts below zero are clipped before
scoring.

``backtest_stage`` runs a backtest once per input and settings and stores
its artifacts: the fitted model with its input order and cutoff, the
prediction table, the importance CSV and the metrics JSON document.  The
report jobs read those artifacts instead of fitting again, the way a
dashboard reads what a training run left behind.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.metrics import improvement_pct, mae, rmse, wape
from panelcast.functions.time import ntz, plus_hours
from panelcast.operators.boosted import (
    IMPORTANCE_SCHEMA,
    feature_importance,
    fit_forecaster,
    input_names,
    predict,
    rank_features,
)
from panelcast.operators.evaluation import series_errors, worst_series
from panelcast.operators.forecasting import seasonal_naive
from panelcast.operators.keys import number_keys, with_key_numbers
from panelcast.operators.ranges import with_ranges
from panelcast.operators.reshape import hourly_totals
from panelcast.plans import common
from panelcast.plans.common import DISPATCH_JOB, LIVE_JOB, TRIPS_JOB, ForecastJob, materialize
from panelcast.session import job_dir
from panelcast.sources import store
from panelcast.sources.tables import table_path

PREDICTION_COLUMNS = ["bucket_ts", "series_id", "demand", "baseline_prediction", "model_prediction"]

MODEL_METADATA = T.StructType(
    [
        T.StructField("cutoff", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("key_column", T.StringType()),
        T.StructField("key_coding", T.StringType()),
    ]
)


@dataclass
class Backtest:
    """What one holdout backtest produced."""

    model: PipelineModel
    test: DataFrame
    predictions: DataFrame
    metrics: DataFrame
    importance: DataFrame
    training_rows: int
    testing_rows: int
    keys: DataFrame | None = None


def in_parallel(fn, items, max_workers: int = 4) -> list:
    """Run ``fn`` over ``items`` from several driver threads, keeping the order.

    Tree fitting is a long chain of short Spark jobs, so independent fits
    overlap well; Spark schedules their tasks side by side.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def spread(df: DataFrame, rows: int, rows_per_task: int = 30_000) -> DataFrame:
    """Spread training rows over tasks before fitting, ``rows_per_task`` each.

    The fit samples rows per partition, so partitions depend on the rows alone:
    the same rows give the same model whatever the cluster's size.
    """
    return df.repartition(max(1, -(-rows // rows_per_task)), "series_id", "bucket_ts")


def metric_struct(actual: str, forecast: str):
    return F.struct(
        mae(actual, forecast).alias("mae"), rmse(actual, forecast).alias("rmse"), wape(actual, forecast).alias("wape")
    )


def metrics_document(predictions: DataFrame, cutoff: str, training_rows: int) -> DataFrame:
    """One row: test start date, split sizes and both forecasts' pooled metrics."""
    return predictions.agg(
        F.lit(cutoff[:10]).alias("test_start_date"),
        F.lit(training_rows).cast("long").alias("training_rows"),
        F.count(F.lit(1)).alias("testing_rows"),
        metric_struct("demand", "baseline_prediction").alias("baseline"),
        metric_struct("demand", "model_prediction").alias("model"),
    )


def run_backtest(
    spark: SparkSession,
    features: DataFrame,
    job: ForecastJob = TRIPS_JOB,
    cutoff: str | None = None,
    horizon_hours: int | None = None,
) -> Backtest:
    """Fit on rows before ``cutoff`` and score rows from it on (up to ``horizon_hours`` if given)."""
    cutoff = cutoff or job.cutoff
    feats = materialize(features)
    c = ntz(cutoff)
    in_test = F.col("bucket_ts") >= c
    if horizon_hours is not None:
        in_test = in_test & (F.col("bucket_ts") < plus_hours(c, horizon_hours))
    counts = [F.count_if(F.col("bucket_ts") < c).alias("train"), F.count_if(in_test).alias("test")]
    sizes = feats.agg(*counts).first()
    n_train, n_test = int(sizes["train"]), int(sizes["test"])
    if n_test == 0:
        raise ValueError(f"empty test set: no feature rows at or after the cutoff {cutoff}")
    if n_train == 0:
        raise ValueError(f"empty training set: no feature rows before the cutoff {cutoff}")
    keys = None
    if job.string_key:
        keys = materialize(number_keys(feats.where(F.col("bucket_ts") < c)))
        feats = with_key_numbers(feats, keys)
    train = feats.where(F.col("bucket_ts") < c)
    test = feats.where(in_test)
    model = fit_forecaster(
        spread(train, n_train),
        job.inputs,
        job.model,
        string_key="series_id" if job.string_key else None,
    )
    preds = predict(model, seasonal_naive(test, job.season)).select(*PREDICTION_COLUMNS)
    preds = materialize(preds)
    return Backtest(
        model=model,
        test=test,
        predictions=preds,
        metrics=metrics_document(preds, cutoff, n_train),
        importance=feature_importance(spark, model),
        training_rows=n_train,
        testing_rows=n_test,
        keys=keys,
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str, cutoff: str, keys: DataFrame | None = None) -> None:
    """Store the fitted pipeline with its input order, its cutoff and the numbers of text keys, replacing earlier output."""
    model.write().overwrite().save(f"{path}/pipeline")
    if keys is not None:
        store.write_parquet(keys, f"{path}/keys")
    meta = spark.createDataFrame(
        [
            (
                cutoff[:10],
                input_names(model),
                "series_id",
                "plain number" if keys is None else "number in the table keys (alphabetical)",
            )
        ],
        MODEL_METADATA,
    )
    store.write_json(meta, f"{path}/metadata")


def load_model(spark: SparkSession, path: str):
    """Reload a stored forecaster from storage alone: (pipeline, metadata row)."""
    model = PipelineModel.load(f"{path}/pipeline")
    meta = store.read_json(spark, f"{path}/metadata", MODEL_METADATA).first()
    return model, meta


def fingerprint(spark: SparkSession, data_dir: str, job: ForecastJob, cutoff: str, horizon_hours) -> str:
    """Identifies a backtest by its input files (names, sizes and times) and every setting.

    Only file-system metadata is read, never the data.
    """
    path = table_path(data_dir, job.table)
    text = json.dumps(
        {
            "input": path.rstrip("/"),
            **store.content_signature(spark, path),
            "job": repr(job),
            "cutoff": cutoff,
            "horizon": horizon_hours,
        },
        sort_keys=True,
    )
    return hashlib.sha1(text.encode()).hexdigest()[:16]


@dataclass
class StoredBacktest:
    """A backtest's committed artifacts, read back from storage."""

    path: str
    model_path: str
    predictions: DataFrame
    metrics: DataFrame
    importance: DataFrame

    def model(self):
        return load_model(self.predictions.sparkSession, self.model_path)


def backtest_stage(
    spark: SparkSession,
    data_dir: str,
    job: ForecastJob = TRIPS_JOB,
    cutoff: str | None = None,
    horizon_hours: int | None = None,
    features: DataFrame | None = None,
) -> StoredBacktest:
    """Fit and score once per input and settings; later calls read the stored artifacts.

    The artifacts (model with input order and cutoff, prediction table,
    importance CSV, metrics JSON) go to a folder named by the run's
    fingerprint.  The metrics table is committed last, so its commit marks
    the stage as complete: a run stopped earlier is redone, a finished one
    is never refitted.
    """
    cutoff = cutoff or job.cutoff
    if horizon_hours is not None:
        end = dt.datetime.fromisoformat(job.rules.end)
        if dt.datetime.fromisoformat(cutoff) + dt.timedelta(hours=horizon_hours) >= end:
            horizon_hours = None
    tag = fingerprint(spark, data_dir, job, cutoff, horizon_hours)
    base = f"{job_dir(spark, 'backtest', data_dir)}/{tag}"
    if store.latest_commit(spark, f"{base}/metrics_table", tag=tag) is None:
        feats = features if features is not None else common.features(spark, data_dir, job)
        bt = run_backtest(spark, feats, job, cutoff=cutoff, horizon_hours=horizon_hours)
        save_model(spark, bt.model, f"{base}/model", cutoff, bt.keys)
        store.publish(bt.predictions, f"{base}/predictions", tag=tag)
        store.write_csv(bt.importance, f"{base}/feature_importance")
        store.write_json(bt.metrics, f"{base}/metrics")
        store.publish(bt.metrics, f"{base}/metrics_table", tag=tag)
    return StoredBacktest(
        path=base,
        model_path=f"{base}/model",
        predictions=store.read_latest(spark, f"{base}/predictions", tag=tag),
        metrics=store.read_latest(spark, f"{base}/metrics_table", tag=tag),
        importance=rank_features(store.read_csv(spark, f"{base}/feature_importance", IMPORTANCE_SCHEMA)),
    )


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the boosted trees against the weekly baseline; return the metrics document."""
    return backtest_stage(spark, data_dir).metrics


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual demand, weekly baseline and clipped model forecast for every test cell."""
    return backtest_stage(spark, data_dir).predictions


def backtest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input's share of the fitted trees' splits, ranked descending (stored as CSV)."""
    return backtest_stage(spark, data_dir).importance


def importance_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the backtest's importance CSV back with declared types, ascending for a bar chart."""
    bt = backtest_stage(spark, data_dir)
    csv = store.read_csv(spark, f"{bt.path}/feature_importance", IMPORTANCE_SCHEMA)
    return rank_features(csv, ascending=True)


def gbt_worst_zones(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k zones with the largest boosted-tree MAE in the holdout week."""
    errors = series_errors(backtest_stage(spark, data_dir).predictions, "model_prediction")
    return worst_series(errors, k).select("rank", "series_id", "average_actual_demand", "mean_absolute_error")


def gbt_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdout hour: total actual demand, boosted-tree forecast and weekly baseline."""
    return hourly_totals(
        backtest_stage(spark, data_dir).predictions,
        {"actual_demand": "demand", "predicted_demand": "model_prediction", "baseline_demand": "baseline_prediction"},
    )


GBT_ORIGINS = ["2025-01-18 00:00:00", "2025-01-25 00:00:00"]


def gbt_rolling_origin_backtest(spark: SparkSession, data_dir: str, origins=GBT_ORIGINS) -> DataFrame:
    """Refit at each weekly origin and score the week after it, next to the weekly baseline.

    Each origin is a backtest stage of its own, which forecasts all that follows it, so
    jobs with the same origin share one fit.  The origins are fitted concurrently, on one
    feature table: events are read once, and not at all if every stage is stored.
    """
    features = common.features(spark, data_dir).persist()
    try:
        stages = in_parallel(lambda o: backtest_stage(spark, data_dir, cutoff=o, features=features), origins)
    finally:
        features.unpersist()
    docs = []
    for origin, bt in zip(origins, stages):
        week = bt.predictions.where(F.col("bucket_ts") < plus_hours(ntz(origin), 168))
        rows = bt.metrics.first()["training_rows"]
        docs.append(metrics_document(week, origin, rows).select(ntz(origin).alias("origin"), "*"))
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out.select(
        "origin",
        "training_rows",
        "testing_rows",
        *[F.col(f"{m}.{k}").alias(f"{m}_{k}") for m in ("baseline", "model") for k in ("mae", "rmse", "wape")],
    ).orderBy("origin")


def forecast_ranges(
    spark: SparkSession, data_dir: str, calibrate_from="2025-01-18 00:00:00", coverage: float = 0.8, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """Holdout forecasts with a range that should hold actual demand four times in five.

    The model only knows what lies before the calibration week.  Its errors in that week,
    series by series, give the ranges of the weeks after it.
    """
    predictions = backtest_stage(spark, data_dir, job, cutoff=calibrate_from).predictions
    return with_ranges(predictions, "model_prediction", job.cutoff, coverage).select(
        "bucket_ts", "series_id", "demand", "model_prediction", "lower_bound", "upper_bound"
    )


def live_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout backtest as it would have run live, with only the trips received by each hour as inputs."""
    return headline(backtest_stage(spark, data_dir, LIVE_JOB).metrics)


def headline(metrics: DataFrame) -> DataFrame:
    """A metrics document as one flat row, with the model's gain over the baseline."""
    return metrics.select(
        "training_rows",
        "testing_rows",
        *[F.col(f"{m}.{k}").alias(f"{m}_{k}") for m in ("baseline", "model") for k in ("mae", "rmse", "wape")],
        improvement_pct("baseline.mae", "model.mae").alias("mae_improvement_pct"),
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the stored forecaster and check it reproduces the predictions made before saving.

    The backtest's prediction table was scored by the fitted model before it
    was saved; the model reloaded from storage alone scores the same test
    rows again, and the two columns are set side by side.
    """
    bt = backtest_stage(spark, data_dir)
    loaded, meta = bt.model()
    test = common.holdout(spark, data_dir)
    after = predict(loaded, test, out="prediction_after").select("bucket_ts", "series_id", "prediction_after")
    before = bt.predictions.select("bucket_ts", "series_id", F.col("model_prediction").alias("prediction_before"))
    return before.join(after, ["series_id", "bucket_ts"]).select(
        "bucket_ts",
        "series_id",
        "prediction_before",
        "prediction_after",
        F.lit(meta["cutoff"]).alias("saved_cutoff"),
        F.array(*[F.lit(c) for c in meta["inputs"]]).alias("saved_inputs"),
    )


def dispatch_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest on the dispatch features, with the base code's number as an input."""
    return backtest_stage(spark, data_dir, DISPATCH_JOB).metrics
