"""Linear models by series, their backtest, ranges and text-key numbers, against direct computations."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest

from panelcast.operators.keys import number_keys, with_key_numbers
from panelcast.operators.linear import fit_by_series, predict_by_series
from panelcast.operators.ranges import with_ranges
from panelcast.plans import backtest, common, zone_models
from panelcast.plans.common import TRIPS_JOB
from panelcast.sources import store


def direct_solution(x, y, penalty=1.0):
    """Least squares over rows that stand for the penalty, the intercept free of it."""
    inputs = x.shape[1]
    rows = np.vstack([np.column_stack([np.ones(len(x)), x]), np.column_stack([np.zeros(inputs), np.sqrt(penalty) * np.eye(inputs)])])
    return np.linalg.lstsq(rows, np.concatenate([y, np.zeros(inputs)]), rcond=None)[0]


def test_coefficients_equal_a_direct_solution(spark):
    draw = np.random.default_rng(4)
    rows = []
    for key, count in (("a", 60), ("b", 5), ("c", 1)):
        x = draw.normal(3, 2, (count, 3))
        x[:, 2] = x[:, 1]  # the same input twice: only the penalty makes the solution unique
        rows += [(key, *map(float, r), float(2 * r[0] - r[1] + draw.normal() + 5)) for r in x]
    train = spark.createDataFrame(rows, ["series_id", "u", "v", "w", "demand"])
    models = fit_by_series(train, ["u", "v", "w"])
    for m in models.collect():
        own = np.array([r[1:] for r in rows if r[0] == m.series_id])
        assert [m.intercept, *m.coefficients] == pytest.approx(direct_solution(own[:, :3], own[:, 3]), abs=1e-8)
        assert m.training_rows == len(own)
    new = spark.createDataFrame([("a", 1.0, 2.0, 3.0), ("z", 1.0, 2.0, 3.0)], ["series_id", "u", "v", "w"])
    found = {r.series_id: r.prediction for r in predict_by_series(new, models, ["u", "v", "w"]).collect()}
    a = next(m for m in models.collect() if m.series_id == "a")
    assert found == {"a": pytest.approx(a.intercept + np.dot(a.coefficients, [1, 2, 3])), "z": None}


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
    patch.setattr(zone_models, "backtest_stage", small)
    yield
    patch.undo()


def test_zone_model_backtest(spark, folder):
    found = {r.series_id: r for r in zone_models.zone_model_backtest(spark, folder).collect()}
    features = common.features(spark, folder).toPandas().sort_values("bucket_ts")
    inputs = [c for c in TRIPS_JOB.inputs if c != "series_id"]
    assert set(found) == set(features.series_id)
    for key, rows in list(features.groupby("series_id"))[:40]:
        before = rows.bucket_ts < dt.datetime(2025, 1, 25)
        weights = direct_solution(rows[before][inputs].to_numpy(float), rows[before].demand.to_numpy(float))
        test = rows[~before]
        forecast = np.maximum(weights[0] + test[inputs].to_numpy(float) @ weights[1:], 0)
        errors = {
            "weekly_baseline": np.abs(test.demand - test.lag_168).mean(),
            "zone_model": np.abs(test.demand - forecast).mean(),
            "global_model": found[key].global_model_mae,
        }
        assert (found[key].baseline_mae, found[key].zone_model_mae) == pytest.approx((errors["weekly_baseline"], errors["zone_model"]), abs=1e-7)
        assert found[key].best_forecast == min(errors, key=errors.get)


def test_ranges_by_the_order_of_errors(spark):
    start = dt.datetime(2025, 1, 18)
    errors = list(range(1, 169))
    errors[20] = errors[16]  # the 17th and the 21st smallest are equal, so both count
    random.Random(1).shuffle(errors)
    rows = [(start + dt.timedelta(hours=i), 1, 500 + e, 500.0) for i, e in enumerate(errors)]
    rows += [(start + dt.timedelta(hours=168), 1, 7, 30.0), (start + dt.timedelta(hours=168), 2, 7, 30.0)]
    rows += [(start + dt.timedelta(hours=i), 3, 0, 200.0) for i in range(169)]
    table = spark.createDataFrame(rows, "bucket_ts timestamp_ntz, series_id long, demand long, model_prediction double")
    found = with_ranges(table, "model_prediction", "2025-01-25").collect()
    later = {r.series_id: (r.lower_bound, r.upper_bound) for r in found if r.bucket_ts >= dt.datetime(2025, 1, 25)}
    assert later == {1: (47.0, 182.0), 2: (None, None), 3: (0.0, 0.0)}
    assert all(r.lower_bound is None for r in found if r.bucket_ts < dt.datetime(2025, 1, 25))


def test_forecast_ranges_follow_from_the_returned_rows(spark, folder):
    rows = backtest.forecast_ranges(spark, folder).toPandas()
    cut = rows.bucket_ts >= dt.datetime(2025, 1, 25)
    assert rows[~cut].lower_bound.isna().all() and len(rows) == 336 * rows.series_id.nunique()
    for _, own in list(rows.groupby("series_id"))[:30]:
        late = own.bucket_ts >= dt.datetime(2025, 1, 25)
        errors = np.sort((own[~late].demand - own[~late].model_prediction).to_numpy())
        assert len(errors) == 168
        assert own[late].lower_bound.to_numpy() == pytest.approx(np.maximum(own[late].model_prediction + errors[16], 0).to_numpy())
        assert own[late].upper_bound.to_numpy() == pytest.approx(np.maximum(own[late].model_prediction + errors[151], 0).to_numpy())


def test_live_backtest_keeps_sizes_and_nearly_the_baseline(spark, folder):
    live, final = backtest.live_backtest(spark, folder).first(), backtest.holdout_backtest(spark, folder).first()
    assert (live.training_rows, live.testing_rows) == (final.training_rows, final.testing_rows)
    assert live.baseline_mae == pytest.approx(final.baseline.mae)  # no trip arrives more than 167 hours late
    assert live.mae_improvement_pct == pytest.approx(100 * (live.baseline_mae - live.model_mae) / live.baseline_mae)


def test_keys_are_numbered_in_alphabetical_order(spark):
    keys = [f"{a}{i}" for i in range(300) for a in ("B", "b", " B")] + ["", "é"]
    table = spark.createDataFrame([(k,) for k in keys * 2] + [(None,)], "series_id string").repartition(7)
    numbers = number_keys(table)
    assert {r.series_id: r.series_id_code for r in numbers.collect()} == {k: float(i) for i, k in enumerate(sorted(keys))}
    new = spark.createDataFrame([("B1",), ("unseen",)], "series_id string")
    assert {r.series_id: r.series_id_code for r in with_key_numbers(new, numbers).collect()} == {"B1": float(sorted(keys).index("B1")), "unseen": -1.0}


def test_zone_models_are_stored_with_inputs_and_cutoff(spark, folder):
    path = tempfile.mkdtemp(prefix="zone-models-test-") + "/models"
    train = common.features(spark, folder).where("bucket_ts < '2025-01-25' AND series_id = 97")
    row = zone_models.store_series_models(train, ["hour", "lag_1"], TRIPS_JOB.cutoff, path).first()
    assert (row.series_id, row.inputs, row.cutoff, len(row.coefficients)) == (97, ["hour", "lag_1"], "2025-01-25", 2)
    assert store.read_latest(spark, path).count() == 1
