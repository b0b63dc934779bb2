"""Forecast-error expressions.

All metrics are pooled over every scored cell, never averaged per series.
A cell is scored when both the actual and the forecast are present; a NULL
or NaN forecast is missing and is left out of every metric, the WAPE
denominator included.  Everything here is an aggregate expression, so the
metrics of any number of forecasts come out of one pass over the data with
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(value: str | Column) -> Column:
    """True when a value is neither NULL nor NaN."""
    v = as_column(value).cast("double")
    return v.isNotNull() & ~F.isnan(v)


def clip_nonnegative(forecast: str | Column) -> Column:
    """Raise negative forecasts to 0.0; NULL stays NULL and NaN stays NaN.

    ``greatest(x, 0)`` is avoided: it would turn a missing forecast into 0.
    """
    p = as_column(forecast).cast("double")
    return F.when(p < 0, F.lit(0.0)).otherwise(p)


def absolute_error(actual: str | Column, forecast: str | Column) -> Column:
    return F.abs(as_column(actual).cast("double") - as_column(forecast).cast("double"))


def scored(actual: str | Column, forecast: str | Column) -> Column:
    return as_column(actual).isNotNull() & is_present(forecast)


def mae(actual, forecast) -> Column:
    ok = scored(actual, forecast)
    return F.avg(F.when(ok, absolute_error(actual, forecast)))


def rmse(actual, forecast) -> Column:
    ok = scored(actual, forecast)
    err = as_column(actual).cast("double") - as_column(forecast).cast("double")
    return F.sqrt(F.avg(F.when(ok, err * err)))


def wape(actual, forecast) -> Column:
    """Total absolute error over total absolute actual; 0.0 when that total is 0."""
    ok = scored(actual, forecast)
    num = F.sum(F.when(ok, absolute_error(actual, forecast)))
    den = F.sum(F.when(ok, F.abs(as_column(actual).cast("double"))))
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def scored_rows(actual, forecast) -> Column:
    return F.count_if(scored(actual, forecast))


def missing_rows(actual, forecast) -> Column:
    return F.count_if(~scored(actual, forecast))


def metric_columns(actual, forecast, prefix: str = "") -> list[Column]:
    """MAE, RMSE, WAPE, scored and missing row counts as named aggregates."""
    return [
        mae(actual, forecast).alias(f"{prefix}mae"),
        rmse(actual, forecast).alias(f"{prefix}rmse"),
        wape(actual, forecast).alias(f"{prefix}wape"),
        scored_rows(actual, forecast).alias(f"{prefix}scored_rows"),
        missing_rows(actual, forecast).alias(f"{prefix}missing_rows"),
    ]


def improvement_pct(baseline_mae: str | Column, other_mae: str | Column) -> Column:
    """100 * (baseline - other) / baseline; NULL when the baseline MAE is 0 or missing."""
    b, m = as_column(baseline_mae), as_column(other_mae)
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide((b - m) * F.lit(100.0), b)
    )
