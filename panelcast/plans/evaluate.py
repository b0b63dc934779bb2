"""Evaluate: baseline forecasts on the holdout week and the reports built on them.

The seasonal-naive baseline is the 168-hour lag.  Where a second forecast is
needed without fitting a model, the 24-hour trailing mean stands in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.metrics import metric_columns
from panelcast.operators.disruptions import disrupted_hours, undisrupted_baseline
from panelcast.operators.evaluation import (
    compare_forecasts,
    rolling_origin_metrics,
    series_errors,
    worst_series,
)
from panelcast.operators.forecasting import (
    clipped,
    recursive_moving_average,
    seasonal_naive,
    seasonal_naive_ahead,
    trend_forecast,
)
from panelcast.operators.reshape import hourly_totals, series_view
from panelcast.operators.validation import valid_events
from panelcast.plans import common
from panelcast.plans.common import TRIPS_JOB, ForecastJob, materialize
from panelcast.session import job_dir
from panelcast.sources import store
from panelcast.sources.tables import read_trips

KEYS = ["bucket_ts", "series_id"]
SECOND_FORECAST = "rolling_mean_24"
DEFAULT_ZONE = 97


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Test rows with the weekly seasonal-naive forecast: demand one week earlier."""
    test = common.holdout(spark, data_dir, job)
    return seasonal_naive(test, job.season).select(*KEYS, "demand", "baseline_prediction")


def clipped_forecast(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """A trend forecast ``2 * lag_1 - lag_24`` on test rows, and the same clipped at zero."""
    test = common.holdout(spark, data_dir, job)
    raw = trend_forecast("lag_1", "lag_24")
    return test.select(*KEYS, "demand", raw.alias("raw_forecast")).withColumn(
        "clipped_forecast", clipped(F.col("raw_forecast"))
    )


def baseline_holdout_metrics(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Pooled MAE, RMSE and WAPE of the weekly baseline over the holdout week."""
    test = common.holdout(spark, data_dir, job)
    return test.agg(*metric_columns("demand", job.baseline_col)).select("mae", "rmse", "wape", "scored_rows")


def forecast_metrics(
    spark: SparkSession, data_dir: str, forecast: str = SECOND_FORECAST, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """Pooled metrics of any forecast column, with scored and unscored row counts."""
    test = common.holdout(spark, data_dir, job)
    return test.agg(*metric_columns("demand", forecast))


def model_comparison(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Weekly baseline against the trailing-mean forecast, with each one's MAE gain."""
    test = common.holdout(spark, data_dir, job)
    cmp = compare_forecasts(
        test, {"weekly_baseline": job.baseline_col, "moving_average": SECOND_FORECAST}, "weekly_baseline"
    )
    return cmp.select("model", "mae", "rmse", "wape", "mae_improvement_pct")


def zone_errors(
    spark: SparkSession, data_dir: str, forecast: str | None = None, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """Per zone: average actual demand and mean absolute error over the holdout week."""
    test = common.holdout(spark, data_dir, job)
    return series_errors(test, forecast or job.baseline_col)


def worst_zones_last_week(
    spark: SparkSession, data_dir: str, k: int = 15, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """The k zones the weekly baseline forecast worst over the holdout week, from raw trips."""
    test = common.holdout(spark, data_dir, job)
    errors = series_errors(test, job.baseline_col)
    return worst_series(errors, k).select("rank", "series_id", "average_actual_demand", "mean_absolute_error")


ROLLING_ORIGINS = [f"2025-01-{d:02d}" for d in range(15, 26)]


def rolling_origin_baseline(
    spark: SparkSession, data_dir: str, origins=ROLLING_ORIGINS, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """Weekly-baseline errors for the week after each daily origin, in one aggregation."""
    feats = common.features(spark, data_dir, job)
    return rolling_origin_metrics(feats, origins, 168, job.baseline_col)


def holdout_hourly_totals(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Per holdout hour: total actual demand, second forecast and weekly baseline over all zones."""
    test = common.holdout(spark, data_dir, job)
    return hourly_totals(
        test,
        {"actual_demand": "demand", "predicted_demand": SECOND_FORECAST, "baseline_demand": job.baseline_col},
    ).withColumn("baseline_demand", F.col("baseline_demand").cast("double"))


def holdout_zone_view(
    spark: SparkSession, data_dir: str, zone: int = DEFAULT_ZONE, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """One zone's holdout week: actual, second forecast and baseline, renamed for display."""
    test = common.holdout(spark, data_dir, job).withColumn(
        "baseline_prediction", F.col(job.baseline_col).cast("double")
    )
    return series_view(
        test,
        zone,
        {"actual_demand": "demand", "predicted_demand": SECOND_FORECAST, "baseline_demand": "baseline_prediction"},
    ).orderBy("bucket_ts")


def disruption_free_baseline(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """The weekly baseline over the holdout, and the same from each hour's latest undisrupted week.

    A storm or an outage of the feed a week earlier is thus not forecast again.  The
    disrupted hours are stored with their total and usual total.
    """
    panel = materialize(common.panel(spark, data_dir, job))
    hours = materialize(disrupted_hours(panel, job.cutoff))
    out = f"{job_dir(spark, 'disruption_free_baseline', data_dir)}/disrupted_hours"
    store.write_parquet(hours.where("disrupted").drop("disrupted").coalesce(1), out)
    return undisrupted_baseline(panel, hours, job.rules.start, job.cutoff, job.season)


def next_week_baseline_forecast(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Weekly-naive forecast for the week after the period, for every zone."""
    panel = common.panel(spark, data_dir, job)
    return seasonal_naive_ahead(panel, job.rules.end, job.season, 168)


def recursive_moving_average_forecast(
    spark: SparkSession, data_dir: str, window: int = 24, horizon: int = 24, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """Next 24 hours per zone as a trailing 24-hour mean fed by its own forecasts."""
    panel = common.panel(spark, data_dir, job)
    return recursive_moving_average(spark, panel, job.rules.end, window, horizon)


def approx_zone_demand_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """Approximate median and 90th percentile of hourly demand per zone (zeros included).

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a long or hot series never gathers in one place.
    """
    panel = common.panel(spark, data_dir, job)
    q = F.percentile_approx("demand", [0.5, 0.9], accuracy)
    return (
        panel.groupBy("series_id")
        .agg(q.alias("q"))
        .select(
            "series_id",
            F.col("q")[0].cast("long").alias("p50_demand"),
            F.col("q")[1].cast("long").alias("p90_demand"),
        )
    )


def approx_distinct_trips_by_day(
    spark: SparkSession, data_dir: str, rsd: float = 0.005, job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """Per pickup day: exact valid rows and a HyperLogLog++ estimate of distinct trip ids."""
    rules = job.rules
    trips = valid_events(read_trips(spark, data_dir, ["trip_id", rules.ts_col, rules.key_col]), rules)
    return (
        trips.groupBy(F.to_date(F.col(rules.ts_col)).alias("bucket_date"))
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.approx_count_distinct("trip_id", rsd).alias("approx_distinct_trips"),
        )
        .orderBy("bucket_date")
    )


BASELINES = {
    "weekly_baseline": "lag_168",
    "daily_naive": "lag_24",
    "last_hour": "lag_1",
    "moving_average_24": "rolling_mean_24",
    "moving_average_168": "rolling_mean_168",
}


def baseline_forecast_comparison(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Every model-free forecast on the holdout week, scored in one pass against the weekly baseline.

    Candidates: the weekly and daily seasonal-naive forecasts, the last
    hour, the 24- and 168-hour trailing means and the clipped trend
    ``max(2 * lag_1 - lag_24, 0)``.  One row per forecast with pooled MAE,
    RMSE, WAPE, scored rows and MAE gain over the weekly baseline, best
    MAE first.
    """
    test = common.holdout(spark, data_dir, job)
    forecasts = {name: F.col(col) for name, col in BASELINES.items()}
    forecasts["clipped_trend"] = clipped(trend_forecast("lag_1", "lag_24"))
    cmp = compare_forecasts(test, forecasts, "weekly_baseline")
    return cmp.select("model", "mae", "rmse", "wape", "scored_rows", "mae_improvement_pct").orderBy("mae", "model")
