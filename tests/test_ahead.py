"""Recursive forecasting with the trees, against a step-by-step computation in plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.boosted import fit_forecaster
from panelcast.operators.features import build_features, model_inputs
from panelcast.operators.tree_arrays import tree_arrays
from panelcast.plans.ahead import recursive_forecast
from panelcast.plans.common import TRIPS_JOB
from tests.test_backtest import seasonal

TINY = TRIPS_JOB.model.with_(trees=4, max_depth=3, learning_rate=0.2)
END = dt.datetime(2025, 2, 1)


def inputs_for(series_id, ts, history):
    hour, dow = ts.hour, ts.weekday()
    row = {
        "series_id": series_id,
        "hour": hour,
        "day_of_week": dow,
        "day_of_month": ts.day,
        "is_weekend": int(dow >= 5),
        "hour_sin": math.sin(2 * math.pi * hour / 24),
        "hour_cos": math.cos(2 * math.pi * hour / 24),
        "day_sin": math.sin(2 * math.pi * dow / 7),
        "day_cos": math.cos(2 * math.pi * dow / 7),
        "lag_1": history[-1],
        "lag_24": history[-24],
        "lag_168": history[-168],
        "rolling_mean_24": sum(history[-24:]) / 24,
        "rolling_mean_168": sum(history[-168:]) / 168,
    }
    return row


def test_recursive_forecast_matches_step_by_step(spark):
    panel = seasonal(spark, 3)
    feats = build_features(panel)
    model = fit_forecaster(feats, model_inputs(), TINY)
    got = {
        (r.series_id, r.bucket_ts): r.forecast
        for r in recursive_forecast(panel, model, END, horizon=5, checkpoint_every=2).collect()
    }
    assert len(got) == 15
    history = {}
    for r in panel.orderBy("bucket_ts").collect():
        history.setdefault(r.series_id, []).append(float(r.demand))
    for step in range(5):
        ts = END + dt.timedelta(hours=step)
        rows = [inputs_for(k, ts, h) for k, h in sorted(history.items())]
        frame = spark.createDataFrame(rows).select(*[F.col(c).cast("double").alias(c) for c in model_inputs()])
        frame = frame.withColumn("series_id", F.col("series_id").cast("long"))
        preds = {r.series_id: max(r.raw_prediction, 0.0) for r in model.transform(frame).collect()}
        for k, p in preds.items():
            assert got[(k, ts)] == pytest.approx(p, abs=1e-9)
            history[k].append(p)


def test_a_longer_forecast_takes_no_more_jobs(spark):
    panel = seasonal(spark, 3).localCheckpoint()
    model = fit_forecaster(build_features(panel), model_inputs(), TINY)
    jobs = {}
    for horizon in (1, 48):
        spark.sparkContext.setJobGroup(f"ahead-{horizon}", "forecast ahead")
        assert len(recursive_forecast(panel, model, END, horizon).collect()) == 3 * horizon
        jobs[horizon] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"ahead-{horizon}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[48] <= jobs[1]


def test_tree_arrays_predict_as_the_model_does(spark):
    feats = build_features(seasonal(spark, 4)).localCheckpoint()
    model = fit_forecaster(feats, model_inputs(), TINY.with_(trees=12, max_depth=6))
    rows = model.transform(feats).select("features", "raw_prediction").collect()
    found = tree_arrays(model).predict(np.array([r.features.toArray() for r in rows]))
    assert found == pytest.approx([r.raw_prediction for r in rows], abs=1e-9)
