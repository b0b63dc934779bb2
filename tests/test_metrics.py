"""Pooled metrics, the zero-denominator WAPE, empty inputs and clipping."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.metrics import clip_nonnegative, improvement_pct
from panelcast.operators.evaluation import compare_forecasts, pooled_metrics

SCHEMA = T.StructType([T.StructField("actual", T.LongType()), T.StructField("forecast", T.DoubleType())])


def metrics(spark, rows):
    return pooled_metrics(spark.createDataFrame(rows, SCHEMA), "actual", "forecast").first()


def test_basic_values(spark):
    m = metrics(spark, [(0, 1.0), (2, 2.0), (4, 1.0), (10, 14.0)])
    assert (m.mae, m.rmse, m.wape) == pytest.approx((2.0, 2.549510, 0.5), abs=1e-6)


def test_zero_denominator_gives_zero_wape(spark):
    m = metrics(spark, [(0, 1.0), (0, 3.0)])
    assert (m.mae, m.rmse, m.wape) == pytest.approx((2.0, 2.236068, 0.0), abs=1e-6)


def test_no_rows_give_nulls(spark):
    m = metrics(spark, [])
    assert (m.mae, m.rmse, m.wape, m.scored_rows) == (None, None, None, 0)


def test_missing_forecasts_are_left_out_everywhere(spark):
    m = metrics(spark, [(0, 1.0), (2, 2.0), (4, 1.0), (10, 14.0), (100, None), (50, float("nan"))])
    assert (m.mae, m.wape, m.scored_rows, m.missing_rows) == pytest.approx((2.0, 0.5, 4, 2))


def test_clipping(spark):
    df = spark.createDataFrame([(-1.5,), (0.0,), (2.5,), (None,), (float("nan"),)], "p double")
    got = [r[0] for r in df.select(clip_nonnegative("p")).collect()]
    assert got[:3] == [0.0, 0.0, 2.5] and got[3] is None and math.isnan(got[4])


def test_comparison_gain_and_zero_baseline(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (3, 3.0, 2.0)], "demand long, a double, b double")
    rows = {r.model: r for r in compare_forecasts(df, {"a": "a", "b": "b"}, "a").collect()}
    assert rows["a"].mae == 0.0 and rows["a"].mae_improvement_pct is None
    assert rows["b"].mae == 1.0
    gain = spark.range(1).select(improvement_pct(F.lit(4.0), F.lit(3.0))).first()[0]
    assert gain == pytest.approx(25.0)
