"""Forecasts issued every day from what was known then, kept, and later set against actual demand.

Two things make this unlike a backtest.  A day's forecast only counts trips that had
been received when it was issued, so it can't profit from late records.  And it is
stored once: whatever arrives later, a stored forecast stays as it was issued.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import ntz, parse_bound
from panelcast.operators.boosted import fit_forecaster
from panelcast.operators.features import build_features
from panelcast.operators.panel import densify
from panelcast.operators.received import counts_by_arrival
from panelcast.plans.ahead import forecast_from, last_season
from panelcast.plans.backtest import load_model, save_model, spread
from panelcast.plans.common import TRIPS_JOB, ForecastJob, materialize
from panelcast.session import job_dir
from panelcast.sources import store
from panelcast.sources.tables import read_raw

FIRST_ISSUE = "2025-01-25 00:00:00"


def known_panel(counts: DataFrame, at, start) -> DataFrame:
    """The dense panel from ``start`` to ``at`` as it was known at ``at``, a full hour.

    ``counts`` are by arrival.  Series are those with an event received by then.
    """
    known = counts.where((F.col("known_ts") <= ntz(at)) & (F.col("bucket_ts") < ntz(at)))
    return densify(known.groupBy("series_id", "bucket_ts").agg(F.sum("n").alias("demand")), start, at)


def issue_counts(spark: SparkSession, data_dir: str, issues: Sequence, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """All events counted by the first of ``issues`` that knows them, in one scan."""
    events = read_raw(spark, data_dir, job.table, [job.rules.ts_col, job.rules.key_col, job.arrival_col])
    return materialize(counts_by_arrival(events, job.rules, job.arrival_col, [parse_bound(i) for i in issues]))


def fitted_once(spark: SparkSession, counts: DataFrame, at, path: str, job: ForecastJob) -> PipelineModel:
    """The stored model, fitted on the features known at ``at`` if there is none yet."""
    if store.latest_commit(spark, path) is None:
        train = materialize(build_features(known_panel(counts, at, job.rules.start), job.lags, job.windows))
        rows = train.count()
        if rows == 0:
            raise ValueError(f"no feature rows are known at {at}")
        save_model(spark, fit_forecaster(spread(train, rows), job.inputs, job.model), f"{path}/model", str(at))
        store.publish(spark.createDataFrame([(str(at), rows)], "known_at string, training_rows long"), path)
    return load_model(spark, f"{path}/model")[0]


def issue_forecasts(
    spark: SparkSession,
    data_dir: str,
    issues: Sequence,
    out: str,
    horizon: int = 24,
    job: ForecastJob = TRIPS_JOB,
    counts: DataFrame | None = None,
) -> DataFrame:
    """(issued_ts, bucket_ts, series_id, baseline_prediction, model_prediction) of all ``issues``.

    A live job calls this each midnight with one more issue.  Only issues that aren't
    stored yet are forecast, all in the same steps, and each is stored on its own.
    ``counts`` are the ``issue_counts`` of these issues, if the caller has them.
    """
    times = sorted(parse_bound(i) for i in issues)
    path = f"{out}/forecasts"
    missing = [t for t in times if store.latest_commit(spark, path, tag=str(t)) is None]
    if missing:
        if counts is None:
            counts = issue_counts(spark, data_dir, times, job)
        model = fitted_once(spark, counts, times[0], f"{out}/forecaster", job)
        states = [last_season(known_panel(counts, t, job.rules.start), t, job.season) for t in missing]
        state = states[0]
        for other in states[1:]:
            state = state.unionByName(other)
        state = materialize(state)
        step = F.timestamp_diff("HOUR", F.col("issued_ts"), F.col("bucket_ts")).cast("int") % job.season
        rows = forecast_from(state, model, horizon, job).withColumnRenamed("forecast", "model_prediction")
        rows = rows.join(state, ["issued_ts", "series_id"]).withColumn("baseline_prediction", F.get("history", step))
        rows = materialize(rows.select("issued_ts", "bucket_ts", "series_id", "baseline_prediction", "model_prediction"))
        for t in missing:
            store.publish(rows.where(F.col("issued_ts") == ntz(t)).coalesce(1), path, tag=str(t))
    stored = store.read_latest(spark, path, tag=str(times[0]))
    for t in times[1:]:
        stored = stored.unionByName(store.read_latest(spark, path, tag=str(t)))
    return stored


def daily_forecast_cycle(spark: SparkSession, data_dir: str, first=FIRST_ISSUE, days: int = 7, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Each midnight's forecasts of every zone's next 24 hours, beside the demand that came.

    What was known at each midnight and the final demand come from the same counts.
    """
    issues = [parse_bound(first) + dt.timedelta(days=i) for i in range(days)]
    counts = issue_counts(spark, data_dir, issues, job)
    forecasts = issue_forecasts(spark, data_dir, issues, job_dir(spark, "daily_forecast_cycle", data_dir), job=job, counts=counts)
    final = counts.groupBy("series_id", "bucket_ts").agg(F.sum("n").alias("demand"))
    actual = densify(final, job.rules.start, job.rules.end).where(F.col("bucket_ts") >= ntz(issues[0]))
    return forecasts.join(actual, ["series_id", "bucket_ts"], "left").select(
        "issued_ts", "bucket_ts", "series_id", "demand", "baseline_prediction", "model_prediction"
    )
