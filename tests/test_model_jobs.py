"""The boosted-tree jobs on the trip and dispatch tables, with a few small trees: windows, columns and exact baselines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcast.operators.features import model_inputs
from panelcast.plans import backtest, common
from panelcast.plans.common import DISPATCH_JOB, TRIPS_JOB

WEEK = 168
CUTOFF = dt.datetime(2025, 1, 25)


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="module", autouse=True)
def small_trees():
    """The jobs as they are, but with 3 trees of depth 3."""
    stage = backtest.backtest_stage

    def small(spark, data_dir, job=TRIPS_JOB, **options):
        return stage(spark, data_dir, job.with_(model=job.model.with_(trees=3, max_depth=3)), **options)

    patch = pytest.MonkeyPatch()
    patch.setattr(backtest, "backtest_stage", small)
    yield
    patch.undo()


def baseline_from(spark, folder, start, job=TRIPS_JOB):
    """(series, MAE of the weekly baseline) over the week from ``start``, straight from the panel."""
    panel = common.panel(spark, folder, job)
    earlier = panel.select("series_id", (F.col("bucket_ts") + F.expr("INTERVAL 7 DAYS")).alias("bucket_ts"), F.col("demand").alias("before"))
    week = panel.where((F.col("bucket_ts") >= F.lit(start)) & (F.col("bucket_ts") < F.lit(start + dt.timedelta(days=7))))
    return week.join(earlier, ["series_id", "bucket_ts"]).agg(F.countDistinct("series_id"), F.avg(F.abs(F.col("demand") - F.col("before")))).first()


def test_holdout_backtest(spark, folder):
    series, mae = baseline_from(spark, folder, CUTOFF)
    doc = backtest.holdout_backtest(spark, folder).first()
    assert (doc.test_start_date, doc.training_rows, doc.testing_rows) == ("2025-01-25", series * 17 * 24, series * WEEK)
    assert doc.baseline.mae == pytest.approx(mae)
    assert doc.model.mae > 0


def test_dispatch_holdout_backtest(spark, folder):
    series, mae = baseline_from(spark, folder, CUTOFF, DISPATCH_JOB)
    doc = backtest.dispatch_holdout_backtest(spark, folder).first()
    assert (doc.training_rows, doc.testing_rows) == (series * 17 * 24, series * WEEK)
    assert doc.baseline.mae == pytest.approx(mae)


def test_rolling_origins_score_one_week_each(spark, folder):
    rows = backtest.gbt_rolling_origin_backtest(spark, folder).collect()
    assert [r.origin for r in rows] == [dt.datetime(2025, 1, 18), CUTOFF]
    for row, days in zip(rows, (10, 17), strict=True):
        series, mae = baseline_from(spark, folder, row.origin)
        assert (row.training_rows, row.testing_rows) == (series * days * 24, series * WEEK)
        assert row.baseline_mae == pytest.approx(mae)


def test_rolling_origins_share_one_feature_table(spark, folder, monkeypatch):
    build, built = common.features, []
    monkeypatch.setattr(common, "features", lambda *args: built.append(args) or build(*args))
    rows = backtest.gbt_rolling_origin_backtest(spark, folder, ["2025-01-15 00:00:00", "2025-01-16 00:00:00"]).collect()
    assert len(rows) == 2 and len(built) == 1


def test_predictions_feed_worst_zones_and_totals(spark, folder):
    found = backtest.backtest_predictions(spark, folder)
    assert found.columns == ["bucket_ts", "series_id", "demand", "baseline_prediction", "model_prediction"]
    rows = found.collect()
    assert min(r.bucket_ts for r in rows) == CUTOFF and min(r.model_prediction for r in rows) >= 0

    errors, hours = {}, {}
    for r in rows:
        errors.setdefault(r.series_id, []).append(abs(r.demand - r.model_prediction))
        hours[r.bucket_ts] = hours.get(r.bucket_ts, 0) + r.demand
    worst = backtest.gbt_worst_zones(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in worst] == list(range(1, 16))
    assert [r.mean_absolute_error for r in worst] == pytest.approx(sorted((sum(e) / len(e) for e in errors.values()), reverse=True)[:15])

    totals = backtest.gbt_hourly_totals(spark, folder)
    assert totals.columns == ["bucket_ts", "actual_demand", "predicted_demand", "baseline_demand"]
    assert {r.bucket_ts: r.actual_demand for r in totals.collect()} == hours and len(hours) == WEEK


def test_importances_and_their_csv(spark, folder):
    ranked = backtest.backtest_feature_importance(spark, folder).collect()
    assert {r.feature for r in ranked} == set(model_inputs())
    assert sum(r.importance for r in ranked) == pytest.approx(1)
    values = [r.importance for r in backtest.importance_csv_roundtrip(spark, folder).collect()]
    assert values == sorted(r.importance for r in ranked)


def test_reloaded_model_repeats_its_predictions(spark, folder):
    rows = backtest.model_save_reload(spark, folder).collect()
    assert len(rows) == backtest.backtest_predictions(spark, folder).count()
    assert all(r.prediction_before == r.prediction_after for r in rows)
    assert (rows[0].saved_cutoff, rows[0].saved_inputs) == ("2025-01-25", model_inputs())
