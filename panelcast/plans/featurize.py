"""Featurize: calendar, cyclical, lag and trailing-mean columns on the hourly panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.evaluation import label_split
from panelcast.operators.features import (
    CALENDAR_COLUMNS,
    CYCLICAL_COLUMNS,
    add_calendar,
    add_cyclical,
    add_lags,
    add_rolling_means,
    build_features,
    lag_names,
    rolling_names,
)
from panelcast.plans import common
from panelcast.plans.common import LIVE_JOB, TRIPS_JOB, ForecastJob
from panelcast.session import job_dir
from panelcast.sources import store

log = logging.getLogger(__name__)

KEYS = ["bucket_ts", "series_id"]


def calendar_features(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Hour, Monday-based weekday, day of month and weekend flag for every panel row."""
    return add_calendar(common.panel(spark, data_dir, job)).select(*KEYS, *CALENDAR_COLUMNS)


def cyclical_features(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Hour of day and weekday on the unit circle for every panel row."""
    return add_cyclical(common.panel(spark, data_dir, job)).select(*KEYS, *CYCLICAL_COLUMNS)


def lag_features(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Demand 1, 24 and 168 rows earlier in the same series; warm-up rows keep their NULLs."""
    panel = common.panel(spark, data_dir, job)
    return add_lags(panel, job.lags).select(*KEYS, "demand", *lag_names(job.lags))


def rolling_mean_features(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Mean of the previous 24 and 168 rows, excluding the current row; NULL until the window is full."""
    panel = common.panel(spark, data_dir, job)
    return add_rolling_means(panel, job.windows).select(*KEYS, "demand", *rolling_names(job.windows))


def store_features(
    spark: SparkSession, data_dir: str, out: str, job: ForecastJob = TRIPS_JOB, panel: DataFrame | None = None, tag: str = ""
) -> DataFrame:
    """Compute the feature table (from ``panel`` or from raw events) and publish it."""
    source = panel if panel is not None else common.panel(spark, data_dir, job)
    rows = Observation("features")
    feats = build_features(source, job.lags, job.windows).observe(rows, F.count(F.lit(1)).alias("rows"))
    path = store.publish(feats, out, tag=tag)
    stored = spark.read.parquet(path)
    log.info("features %s: %d rows, %d columns", out, rows.get["rows"], len(stored.columns))
    return stored


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features on the panel, warm-up rows dropped; stored and read back."""
    return store_features(spark, data_dir, job_dir(spark, "demand_feature_table", data_dir))


def live_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a live forecaster saw it at each hour, without trips that arrived later; stored and read back."""
    path = f"{job_dir(spark, 'live_feature_table', data_dir)}/features"
    store.write_parquet(common.features(spark, data_dir, LIVE_JOB), path)
    return spark.read.parquet(path)


def train_test_split(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Each feature row labelled 'train' (before the cutoff) or 'test' (from it on)."""
    return label_split(common.features(spark, data_dir, job), job.cutoff).select(*KEYS, "split")


def model_inputs(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """The design matrix: the ordered model inputs as an array of doubles, and the label."""
    feats = label_split(common.features(spark, data_dir, job), job.cutoff)
    vector = F.array(*[F.col(c).cast("double") for c in job.inputs])
    return feats.select(*KEYS, "split", vector.alias("features"), F.col("demand").alias("label"))
