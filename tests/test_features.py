"""Feature rules on small panels built here: lags count rows, trailing means need full windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.features import add_features, build_features, feature_columns

PANEL = T.StructType(
    [
        T.StructField("bucket_ts", T.TimestampNTZType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("demand", T.LongType()),
    ]
)
T0 = dt.datetime(2025, 1, 1)


def ramp(spark, n=200, series=100, offset=0, skip=(), null_at=()):
    rows = [
        (T0 + dt.timedelta(hours=i), series, None if i in null_at else i + offset)
        for i in range(n)
        if i not in skip
    ]
    return spark.createDataFrame(rows, PANEL)


def first(df):
    return df.orderBy("series_id", "bucket_ts").first()


def test_ramp_columns_and_no_missing_values(spark):
    feats = build_features(ramp(spark))
    assert feats.columns == feature_columns()
    assert feats.count() == 32
    nulls = feats.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in feats.columns]).first()
    assert all(v == 0 for v in nulls)


def test_ramp_first_row(spark):
    row = first(build_features(ramp(spark)))
    assert row.bucket_ts == dt.datetime(2025, 1, 8)
    assert (row.demand, row.lag_1, row.lag_24, row.lag_168) == (168, 167, 144, 0)
    assert row.rolling_mean_24 == pytest.approx(155.5)
    assert row.rolling_mean_168 == pytest.approx(83.5)
    assert (row.hour, row.day_of_week, row.day_of_month, row.is_weekend) == (0, 2, 8, 0)
    assert (row.hour_sin, row.hour_cos) == pytest.approx((0.0, 1.0), abs=1e-12)
    assert (row.day_sin, row.day_cos) == pytest.approx((0.974928, -0.222521), abs=1e-6)


def test_ramp_last_row(spark):
    row = build_features(ramp(spark)).orderBy(F.desc("bucket_ts")).first()
    assert row.bucket_ts == dt.datetime(2025, 1, 9, 7)
    assert (row.demand, row.lag_1, row.lag_24, row.lag_168) == (199, 198, 175, 31)
    assert (row.rolling_mean_24, row.rolling_mean_168) == pytest.approx((186.5, 114.5))
    assert (row.hour, row.day_of_week, row.day_of_month) == (7, 3, 9)
    assert (row.hour_sin, row.hour_cos) == pytest.approx((0.965926, -0.258819), abs=1e-6)
    assert (row.day_sin, row.day_cos) == pytest.approx((0.433884, -0.900969), abs=1e-6)


@pytest.mark.parametrize("n,expected", [(168, 0), (169, 1)])
def test_warm_up_boundary(spark, n, expected):
    assert build_features(ramp(spark, n=n)).count() == expected


def test_series_stay_separate(spark):
    panel = ramp(spark).unionByName(ramp(spark, series=200, offset=1000))
    feats = build_features(panel)
    assert feats.count() == 64
    row = first(feats.where("series_id = 200"))
    assert (row.demand, row.lag_1, row.lag_24, row.lag_168) == (1168, 1167, 1144, 1000)
    assert (row.rolling_mean_24, row.rolling_mean_168) == pytest.approx((1155.5, 1083.5))


def test_missing_value_needs_a_full_window(spark):
    feats = build_features(ramp(spark, null_at={10}))
    assert feats.count() == 21
    assert first(feats).demand == 179


def test_lags_count_rows_not_hours(spark):
    feats = build_features(ramp(spark, skip={160}))
    assert feats.count() == 31
    row = first(feats)
    assert (row.demand, row.lag_1, row.lag_24, row.lag_168) == (169, 168, 144, 0)


def test_partial_windows_stay_null_before_warm_up(spark):
    full = add_features(ramp(spark)).orderBy("bucket_ts").collect()
    assert full[23].rolling_mean_24 is None
    assert full[24].rolling_mean_24 == pytest.approx(11.5)
    assert full[167].rolling_mean_168 is None and full[168].lag_168 == 0


def test_no_feature_sees_the_future_or_another_series(spark):
    base = ramp(spark).unionByName(ramp(spark, series=200, offset=1000))
    changed = base.withColumn(
        "demand",
        F.when((F.col("series_id") == 100) & (F.col("bucket_ts") == T0 + dt.timedelta(hours=180)), F.lit(-5)).otherwise(
            F.col("demand")
        ),
    )
    a = {(r.series_id, r.bucket_ts): r for r in add_features(base).collect()}
    b = {(r.series_id, r.bucket_ts): r for r in add_features(changed).collect()}
    cut = T0 + dt.timedelta(hours=180)
    for key, row in a.items():
        other = b[key]
        if key[0] == 200 or key[1] < cut:
            assert row == other
        elif key[1] == cut:
            assert row.asDict() | {"demand": None} == other.asDict() | {"demand": None}


def test_result_does_not_depend_on_partitioning_or_zone(spark):
    panel = ramp(spark).unionByName(ramp(spark, series=200, offset=1000))
    expected = sorted(build_features(panel).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shuffled = build_features(panel.repartition(7).orderBy(F.rand(3)))
        assert sorted(shuffled.collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
