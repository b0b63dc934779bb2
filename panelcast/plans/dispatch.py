"""The same forecasting jobs on the dispatch-request feed, keyed by a base code string.

Keys are used exactly as stored: case and surrounding spaces make different
series.  There is no key range; a request is valid when its time and key are
present and its time lies in the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.evaluation import series_errors, worst_series
from panelcast.plans import common, evaluate, prepare
from panelcast.plans.common import DISPATCH_JOB
from panelcast.session import job_dir


def valid_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests: time and base code present, time inside the period."""
    return common.valid(spark, data_dir, DISPATCH_JOB)


def active_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base codes with at least one valid request, in binary (code point) order."""
    return common.series(spark, data_dir, DISPATCH_JOB).orderBy("series_id")


def dispatch_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per stored base code and wall-clock hour, non-empty cells only."""
    return common.counts(spark, data_dir, DISPATCH_JOB)


def dispatch_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free hourly request counts per base code over the month; stored and read back."""
    out = job_dir(spark, "dispatch_demand_panel", data_dir)
    return prepare.build_and_store_panel(spark, data_dir, out, DISPATCH_JOB).panel


def dispatch_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, cyclical, lag and trailing-mean features on the dispatch panel."""
    return common.features(spark, data_dir, DISPATCH_JOB)


def dispatch_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled weekly-baseline errors over the dispatch panel's holdout week."""
    return evaluate.baseline_holdout_metrics(spark, data_dir, DISPATCH_JOB)


def dispatch_worst_bases(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k base codes with the largest weekly-baseline MAE in the holdout week."""
    test = common.holdout(spark, data_dir, DISPATCH_JOB)
    errors = series_errors(test, DISPATCH_JOB.baseline_col)
    return worst_series(errors, k).select("rank", "series_id", "average_actual_demand", "mean_absolute_error")
