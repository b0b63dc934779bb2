"""Model-free forecasts against brute-force computations on small panels built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from panelcast.operators.forecasting import moving_average_weights, recursive_moving_average, seasonal_naive_ahead

PANEL = T.StructType(
    [
        T.StructField("bucket_ts", T.TimestampNTZType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("demand", T.LongType()),
    ]
)
T0 = dt.datetime(2025, 1, 1)
END = T0 + dt.timedelta(hours=240)


def panel(spark):
    rows = []
    for k in (1, 2):
        for i in range(240):
            rows.append((T0 + dt.timedelta(hours=i), k, (i * 7 + k * 3) % 11 + (5 if k == 2 and i > 200 else 0)))
    return spark.createDataFrame(rows, PANEL), rows


def brute_recursive(values, window, horizon):
    vals = list(map(float, values))
    out = []
    for _ in range(horizon):
        f = sum(vals[-window:]) / window
        out.append(f)
        vals.append(f)
    return out


def test_recursive_moving_average_matches_the_recursion(spark):
    df, rows = panel(spark)
    got = {(r.series_id, r.bucket_ts): r.forecast for r in recursive_moving_average(spark, df, END, 24, 30).collect()}
    assert len(got) == 60
    for k in (1, 2):
        series = [d for (_, key, d) in sorted((r[0], r[1], r[2]) for r in rows if r[1] == k)]
        expected = brute_recursive(series, 24, 30)
        for j, e in enumerate(expected):
            assert got[(k, END + dt.timedelta(hours=j))] == pytest.approx(e, rel=1e-12, abs=1e-12)


def test_weights_sum_to_one():
    rows = moving_average_weights(24, 24)
    for j in range(24):
        assert sum(w for (step, _, w) in rows if step == j) == pytest.approx(1.0)


def test_seasonal_naive_ahead_repeats_the_last_season(spark):
    df, rows = panel(spark)
    got = {(r.series_id, r.bucket_ts): r.forecast for r in seasonal_naive_ahead(df, END, 168, 200).collect()}
    lookup = {(k, ts): d for (ts, k, d) in rows}
    assert len(got) == 2 * 200
    for (k, ts), v in got.items():
        back = ts - dt.timedelta(hours=168)
        while back >= END:
            back -= dt.timedelta(hours=168)
        assert v == lookup[(k, back)]
