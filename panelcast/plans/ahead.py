"""Forecasting past the end of the data with the boosted trees, one hour at a time.

Each series keeps its last ``season`` values in an array, to which its forecasts are
added.  The inputs of the next hour come from that array (lags and trailing means) and
from the hour's calendar.  Series don't depend on each other, so Spark spreads them over
tasks, and each task forecasts its own series hour by hour, all of them at once.  The
trees are sent to the tasks once, not once an hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import check_hourly_period, ntz, plus_hours
from panelcast.operators.features import calendar_columns, cyclical_columns
from panelcast.operators.tree_arrays import tree_arrays
from panelcast.plans import common
from panelcast.plans.backtest import backtest_stage
from panelcast.plans.common import TRIPS_JOB, ForecastJob, materialize


def last_season(panel: DataFrame, end, season: int = 168) -> DataFrame:
    """(issued_ts, series_id, history): each series' last values before ``end``, oldest first."""
    _, e = check_hourly_period("2000-01-01", end)
    recent = panel.where((F.col("bucket_ts") >= plus_hours(ntz(e), -season)) & (F.col("bucket_ts") < ntz(e)))
    values = F.array_sort(F.collect_list(F.struct("bucket_ts", F.col("demand").cast("double").alias("v"))))
    history = recent.groupBy("series_id").agg(F.transform(values, lambda s: s["v"]).alias("history"))
    return history.select(ntz(e).alias("issued_ts"), "series_id", "history")


def with_calendar(state: DataFrame, first: int, last: int) -> DataFrame:
    """``state`` with the calendar inputs of the hours ``first`` to ``last - 1`` after each row's issue, in one array."""
    hours = state.select("issued_ts").distinct().withColumn("step", F.explode(F.sequence(F.lit(first), F.lit(last - 1))))
    hours = hours.withColumn("bucket_ts", plus_hours(F.col("issued_ts"), F.col("step")))
    inputs = F.array(*[c.cast("double") for c in (calendar_columns() | cyclical_columns()).values()])
    ordered = F.array_sort(F.collect_list(F.struct("step", inputs.alias("inputs"))))
    calendar = hours.groupBy("issued_ts").agg(F.flatten(F.transform(ordered, lambda h: h["inputs"])).alias("calendar"))
    return state.join(F.broadcast(calendar), "issued_ts")


def add_forecasts(state: DataFrame, model: PipelineModel, first: int, last: int, job: ForecastJob) -> DataFrame:
    """``state`` with the forecasts of the hours ``first`` to ``last - 1`` after each issue added to the histories."""
    names = model.stages[0].getInputCols()
    trees = state.sparkSession.sparkContext.broadcast(tree_arrays(model))
    calendar_names = list(calendar_columns() | cyclical_columns())
    lags, windows, hours = job.lags, job.windows, last - first

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            known = batch["history"].flatten().to_numpy().reshape(n, -1)
            calendar = batch["calendar"].flatten().to_numpy().reshape(n, hours, len(calendar_names))
            values = np.hstack([known, np.zeros((n, hours))])
            columns = {"series_id": batch["series_id"].to_numpy()}
            for hour in range(hours):
                now = known.shape[1] + hour
                columns |= {name: calendar[:, hour, i] for i, name in enumerate(calendar_names)}
                columns |= {f"lag_{k}": values[:, now - k] for k in lags}
                columns |= {f"rolling_mean_{k}": values[:, now - k : now].sum(axis=1) / k for k in windows}
                inputs = np.column_stack([columns[name] for name in names])
                values[:, now] = np.maximum(trees.value.predict(inputs), 0.0)
            history = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([batch["issued_ts"], batch["series_id"], history], ["issued_ts", "series_id", "history"])

    return with_calendar(state, first, last).mapInArrow(forecast, state.schema)


def forecast_from(
    state: DataFrame, model: PipelineModel, horizon: int, job: ForecastJob = TRIPS_JOB, checkpoint_every: int = 168
) -> DataFrame:
    """(issued_ts, bucket_ts, series_id, forecast): the ``horizon`` hours after each issue, forecasts fed back as inputs."""
    if max(job.lags + job.windows) > job.season:
        raise ValueError("every lag and window must fit in one season of history")
    tasks = state.sparkSession.sparkContext.defaultParallelism
    state = materialize(state.select("issued_ts", "series_id", "history").repartition(tasks, "issued_ts", "series_id"))
    for first in range(0, horizon, checkpoint_every):
        state = materialize(add_forecasts(state, model, first, min(first + checkpoint_every, horizon), job))
    forecasts = F.slice("history", job.season + 1, horizon)
    hours = state.select("issued_ts", "series_id", F.posexplode(forecasts).alias("step", "forecast"))
    return hours.select("issued_ts", plus_hours(F.col("issued_ts"), F.col("step")).alias("bucket_ts"), "series_id", "forecast")


def recursive_forecast(
    panel: DataFrame, model: PipelineModel, end, horizon: int = 168, job: ForecastJob = TRIPS_JOB, checkpoint_every: int = 168
) -> DataFrame:
    """Forecast ``horizon`` hours after ``end`` for every series, feeding forecasts back as inputs."""
    return forecast_from(last_season(panel, end, job.season), model, horizon, job, checkpoint_every).drop("issued_ts")


def recursive_week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week after the data, hour by hour, with the holdout backtest's fitted trees."""
    model, _ = backtest_stage(spark, data_dir).model()
    panel = common.panel(spark, data_dir)
    return recursive_forecast(panel, model, TRIPS_JOB.rules.end, 168)
