"""Forecast ranges from the order of each series' past errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import as_column, clip_nonnegative
from panelcast.functions.time import ntz


def error_bounds(calibration: DataFrame, forecast: str, coverage: float, actual: str = "demand", key: str = "series_id") -> DataFrame:
    """(key, low_error, high_error): errors that the given share of a series' errors lies between.

    Of ``n`` errors in ascending order, these are the ``k``-th and the ``k``-th from the end,
    where ``k`` is ``(n + 1) * (1 - coverage) / 2`` rounded up.  Another error then lies
    outside with a chance of no more than ``1 - coverage``, if it is like the others, save for the
    rounding.  Equal errors each count.  A series has as many errors as the calibration has hours.
    """
    error = as_column(actual) - as_column(forecast)
    errors = calibration.groupBy(key).agg(F.array_sort(F.collect_list(error)).alias("errors"))
    n = F.size("errors")
    k = F.greatest(F.lit(1), F.least(n, F.ceil(F.round((n + 1) * ((1 - coverage) / 2), 9)).cast("int")))
    ends = F.element_at("errors", k), F.element_at("errors", -k)
    return errors.where(n > 0).select(key, F.least(*ends).alias("low_error"), F.greatest(*ends).alias("high_error"))


def with_ranges(
    predictions: DataFrame, forecast: str, start, coverage: float = 0.8, actual: str = "demand", ts: str = "bucket_ts", key: str = "series_id"
) -> DataFrame:
    """Predictions with ``lower_bound`` and ``upper_bound`` from ``start`` on.

    Rows before ``start`` are for calibration and have no bounds.  Bounds below 0 become 0.
    """
    later = F.col(ts) >= ntz(start)
    bounds = error_bounds(predictions.where(~later), forecast, coverage, actual, key)
    joined = predictions.join(bounds, key, "left")
    sums = {"lower_bound": "low_error", "upper_bound": "high_error"}
    added = {name: F.when(later, clip_nonnegative(F.col(forecast) + F.col(error))) for name, error in sums.items()}
    return joined.withColumns(added).drop("low_error", "high_error")
