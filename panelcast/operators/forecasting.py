"""Simple forecasts that need no model: seasonal naive and recursive moving average."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.metrics import clip_nonnegative
from panelcast.functions.time import check_hourly_period, ntz, plus_hours


def seasonal_naive(features: DataFrame, season: int = 168, out: str = "baseline_prediction") -> DataFrame:
    """Weekly (by default) naive forecast: the demand ``season`` rows earlier, as a double."""
    return features.withColumn(out, F.col(f"lag_{season}").cast("double"))


def trend_forecast(short_lag: str = "lag_1", long_lag: str = "lag_24") -> Column:
    """``2 * short_lag - long_lag``: a crude trend forecast that can go negative."""
    return (F.lit(2.0) * F.col(short_lag).cast("double")) - F.col(long_lag).cast("double")


def clipped(col: Column) -> Column:
    return clip_nonnegative(col)


def seasonal_naive_ahead(panel: DataFrame, end, season: int = 168, horizon: int = 168) -> DataFrame:
    """Forecast each series for ``[end, end + horizon)`` by repeating its last season.

    The hour ``t`` gets the demand of the latest panel hour congruent to ``t``
    modulo the season.  Only the panel's last season is read; each of its
    rows emits the forecasts it stands for, so no join is needed.
    """
    _, e = check_hourly_period("2000-01-01", end)
    copies = -(-horizon // season)
    last = panel.where(F.col("bucket_ts") >= plus_hours(ntz(e), -season))
    shifted = last.select(
        "series_id",
        F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("k"),
        "bucket_ts",
        F.col("demand").cast("double").alias("forecast"),
    ).withColumn("bucket_ts", plus_hours(F.col("bucket_ts"), F.col("k") * F.lit(season)))
    return shifted.where(F.col("bucket_ts") < plus_hours(ntz(e), horizon)).select(
        "bucket_ts", "series_id", "forecast"
    )


def moving_average_weights(window: int, horizon: int) -> list[tuple[int, int, float]]:
    """Weights that turn the last ``window`` actuals into each recursive forecast.

    Forecast ``j`` is the mean of the ``window`` values before it, where values
    past the data are earlier forecasts.  That recursion is linear in the
    actuals, so forecast ``j`` equals ``sum_p w[j][p] * actual[p]`` (``p`` = 0
    is the oldest of the last ``window`` hours).  The table has
    ``window * horizon`` rows and depends on the two parameters only.
    """
    values: list[list[float]] = [[1.0 if q == p else 0.0 for q in range(window)] for p in range(window)]
    rows = []
    for j in range(horizon):
        span = values[j : j + window]
        w = [sum(v[p] for v in span) / window for p in range(window)]
        values.append(w)
        rows.extend((j, p, w[p]) for p in range(window) if w[p] != 0.0)
    return rows


def recursive_moving_average(
    spark: SparkSession, panel: DataFrame, end, window: int = 24, horizon: int = 24
) -> DataFrame:
    """Forecast ``horizon`` hours after ``end`` per series as a trailing mean fed by its own forecasts.

    Runs as a join of each series' last ``window`` hours against the weight
    table (bounded by ``window * horizon``, so it is broadcast) and one
    aggregation per (series, hour).
    """
    _, e = check_hourly_period("2000-01-01", end)
    start_w = plus_hours(ntz(e), -window)
    weights = spark.createDataFrame(
        moving_average_weights(window, horizon),
        T.StructType(
            [
                T.StructField("step", T.IntegerType()),
                T.StructField("pos", T.IntegerType()),
                T.StructField("weight", T.DoubleType()),
            ]
        ),
    )
    recent = panel.where((F.col("bucket_ts") >= start_w) & (F.col("bucket_ts") < ntz(e))).select(
        "series_id",
        F.timestamp_diff("HOUR", start_w, F.col("bucket_ts")).cast("int").alias("pos"),
        F.col("demand").cast("double").alias("demand"),
    )
    return (
        recent.join(F.broadcast(weights), "pos")
        .groupBy("series_id", "step")
        .agg(F.sum(F.col("weight") * F.col("demand")).alias("forecast"))
        .select(plus_hours(ntz(e), F.col("step")).alias("bucket_ts"), "series_id", "forecast")
    )
