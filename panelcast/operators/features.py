"""Forecasting features on a dense panel, computed from the past only.

Calendar and cyclical columns depend on the hour alone.  Lags and trailing
means are window functions over ``partitionBy(series_id).orderBy(bucket_ts)``;
they count rows, not clock hours, which is the same thing on a dense panel.
All window columns share one specification, so Spark evaluates them in a
single ``Window`` operator after a single sort.

Trailing means over integer demand use the difference of two running sums
(frames ``(unbounded, -1)`` and ``(unbounded, -n-1)``).  Spark evaluates
running frames incrementally, so the cost per row does not grow with the
window length, and integer sums are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import cyclical, day_of_week, is_weekend

DEFAULT_LAGS = (1, 24, 168)
DEFAULT_WINDOWS = (24, 168)

CALENDAR_COLUMNS = ["hour", "day_of_week", "day_of_month", "is_weekend"]
CYCLICAL_COLUMNS = ["hour_sin", "hour_cos", "day_sin", "day_cos"]


def lag_names(lags: Sequence[int]) -> list[str]:
    return [f"lag_{n}" for n in lags]


def rolling_names(windows: Sequence[int]) -> list[str]:
    return [f"rolling_mean_{n}" for n in windows]


def feature_columns(lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> list[str]:
    """Columns of the feature table, in order."""
    return (
        ["bucket_ts", "series_id", "demand"]
        + CALENDAR_COLUMNS
        + CYCLICAL_COLUMNS
        + lag_names(lags)
        + rolling_names(windows)
    )


def model_inputs(lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> list[str]:
    """The model's ordered numeric inputs: the key, then every derived feature."""
    return ["series_id"] + CALENDAR_COLUMNS + CYCLICAL_COLUMNS + lag_names(lags) + rolling_names(windows)


def series_window(key: str = "series_id", ts: str = "bucket_ts") -> WindowSpec:
    return Window.partitionBy(key).orderBy(ts)


def calendar_columns(ts: str = "bucket_ts") -> dict[str, Column]:
    t = F.col(ts)
    return {
        "hour": F.hour(t),
        "day_of_week": day_of_week(t),
        "day_of_month": F.dayofmonth(t),
        "is_weekend": is_weekend(t),
    }


def cyclical_columns(ts: str = "bucket_ts") -> dict[str, Column]:
    t = F.col(ts)
    hour_sin, hour_cos = cyclical(F.hour(t), 24)
    day_sin, day_cos = cyclical(day_of_week(t), 7)
    return {"hour_sin": hour_sin, "hour_cos": hour_cos, "day_sin": day_sin, "day_cos": day_cos}


def lag_columns(value: str, lags: Sequence[int], w: WindowSpec) -> dict[str, Column]:
    """Value ``n`` rows earlier in the same series; NULL for a series' first ``n`` rows."""
    return {f"lag_{n}": F.lag(F.col(value), n).over(w) for n in lags}


def rolling_mean_columns(
    value: str, windows: Sequence[int], w: WindowSpec, integral: bool = True
) -> dict[str, Column]:
    """Mean of the ``n`` rows before the current one, NULL unless all ``n`` are present."""
    y = F.col(value)
    out = {}
    if integral:
        before_now = w.rowsBetween(Window.unboundedPreceding, -1)
        sum_now = F.sum(y).over(before_now)
        cnt_now = F.count(y).over(before_now)
        for n in windows:
            before_frame = w.rowsBetween(Window.unboundedPreceding, -(n + 1))
            total = sum_now - F.coalesce(F.sum(y).over(before_frame), F.lit(0))
            present = cnt_now - F.count(y).over(before_frame)
            out[f"rolling_mean_{n}"] = F.when(
                present == n, total.cast("double") / F.lit(float(n))
            )
    else:
        for n in windows:
            frame = w.rowsBetween(-n, -1)
            out[f"rolling_mean_{n}"] = F.when(F.count(y).over(frame) == n, F.avg(y).over(frame))
    return out


def _is_integral(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def add_calendar(panel: DataFrame, ts: str = "bucket_ts") -> DataFrame:
    return panel.withColumns(calendar_columns(ts))


def add_cyclical(panel: DataFrame, ts: str = "bucket_ts") -> DataFrame:
    return panel.withColumns(cyclical_columns(ts))


def add_lags(panel: DataFrame, lags=DEFAULT_LAGS, value: str = "demand") -> DataFrame:
    return panel.withColumns(lag_columns(value, lags, series_window()))


def add_rolling_means(panel: DataFrame, windows=DEFAULT_WINDOWS, value: str = "demand") -> DataFrame:
    w = series_window()
    return panel.withColumns(rolling_mean_columns(value, windows, w, _is_integral(panel, value)))


def add_features(panel: DataFrame, lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> DataFrame:
    """All feature columns on every panel row, warm-up rows kept with their NULLs."""
    w = series_window()
    cols = {}
    cols.update(calendar_columns())
    cols.update(cyclical_columns())
    cols.update(lag_columns("demand", lags, w))
    cols.update(rolling_mean_columns("demand", windows, w, _is_integral(panel, "demand")))
    return panel.withColumns(cols).select(*feature_columns(lags, windows))


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True where none of ``subset`` (default: every column) is NULL or NaN, as ``dropna`` keeps."""
    cond = F.lit(True)
    for name in subset or df.columns:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return cond


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset``, by default in any column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def build_features(panel: DataFrame, lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Feature table: every feature computed on the dense panel, then warm-up rows removed.

    Each series loses its first ``max(lags + windows)`` rows.  Filtering by
    time must come after this step; filtering earlier would cut history the
    lags need.
    """
    return drop_incomplete(add_features(panel, lags, windows))
