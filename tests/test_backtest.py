"""The boosted-tree backtest on a strongly seasonal panel built here (20 series, one month)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.functions.time import ntz
from panelcast.operators.boosted import predict
from panelcast.operators.features import build_features, model_inputs
from panelcast.operators.panel import series_hour_grid
from panelcast.plans.backtest import load_model, run_backtest, save_model
from panelcast.plans.common import TRIPS_JOB

SMALL = TRIPS_JOB.with_(model=TRIPS_JOB.model.with_(trees=20, max_depth=5, learning_rate=0.1))


def seasonal(spark, series=20):
    keys = spark.range(1, series + 1).withColumnRenamed("id", "series_id")
    grid = series_hour_grid(keys, "2025-01-01", "2025-02-01")
    k, hour = F.col("series_id"), F.hour("bucket_ts")
    i = F.timestamp_diff("HOUR", ntz("2025-01-01"), F.col("bucket_ts"))
    weekend = F.when(F.weekday("bucket_ts") >= 5, 5).otherwise(0)
    noise = F.pmod(F.xxhash64(k, i), F.lit(7))
    demand = (k % 4 + 1) * (12 - F.abs(hour - 12)) + weekend + noise
    return grid.select("bucket_ts", "series_id", demand.cast("long").alias("demand")).repartition("series_id")


@pytest.fixture(scope="module")
def result(spark):
    return run_backtest(spark, build_features(seasonal(spark)), SMALL)


def test_split_sizes(result):
    assert (result.training_rows, result.testing_rows) == (8160, 3360)


def test_baseline_metrics_are_exact(result):
    doc = result.metrics.first()
    assert doc.test_start_date == "2025-01-25"
    assert (doc.baseline.mae, doc.baseline.rmse) == pytest.approx((2.26875, 2.800882), abs=1e-6)


def test_model_beats_baseline_and_is_non_negative(result):
    doc = result.metrics.first()
    assert doc.model.mae < doc.baseline.mae
    assert result.predictions.where("model_prediction < 0 OR model_prediction IS NULL").count() == 0


def test_importances_are_named_and_sum_to_one(result):
    rows = result.importance.collect()
    assert [r.feature for r in rows] != [] and {r.feature for r in rows} == set(model_inputs())
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in rows)
    values = [r.importance for r in rows]
    assert values == sorted(values, reverse=True)


def test_reloaded_model_predicts_the_same(spark, result):
    path = tempfile.mkdtemp(prefix="model-test-")
    save_model(spark, result.model, path, SMALL.cutoff)
    loaded, meta = load_model(spark, path)
    assert meta.cutoff == "2025-01-25" and list(meta.inputs) == model_inputs()
    a = predict(result.model, result.test, "p").select("series_id", "bucket_ts", "p")
    b = predict(loaded, result.test, "p").select("series_id", "bucket_ts", "p")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_test_set_fails_clearly(spark):
    feats = build_features(seasonal(spark, 2))
    with pytest.raises(ValueError, match="empty test set"):
        run_backtest(spark, feats, SMALL.with_(cutoff="2025-03-01 00:00:00"))


def test_string_keys_enter_as_category_codes(spark):
    panel = seasonal(spark, 3).withColumn("series_id", F.concat(F.lit("B"), F.col("series_id").cast("string")))
    job = SMALL.with_(string_key=True, model=SMALL.model.with_(trees=3, max_depth=3))
    bt = run_backtest(spark, build_features(panel), job)
    assert bt.predictions.schema["series_id"].dataType.simpleString() == "string"
    assert bt.testing_rows == 3 * 168
    assert {r.feature for r in bt.importance.collect()} == set(model_inputs())
    assert bt.metrics.first().model.mae >= 0
    assert dt.date(2025, 1, 25).isoformat() == bt.metrics.first().test_start_date
