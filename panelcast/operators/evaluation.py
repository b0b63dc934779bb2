"""Scoring forecasts: pooled metrics, model comparison, per-series errors, top-k.

Every function is one aggregation.  Comparing several forecasts computes all
their metrics in the same pass instead of unpivoting the input, so the input
is read once and never duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import metrics as M
from panelcast.functions.time import ntz, parse_bound, plus_hours


def time_split(df: DataFrame, cutoff, ts: str = "bucket_ts") -> tuple[DataFrame, DataFrame]:
    """Training rows strictly before the cutoff, test rows at or after it."""
    c = ntz(cutoff)
    return df.where(F.col(ts) < c), df.where(F.col(ts) >= c)


def label_split(df: DataFrame, cutoff, ts: str = "bucket_ts") -> DataFrame:
    """Add ``split``: 'train' before the cutoff and 'test' from it on."""
    return df.withColumn(
        "split", F.when(F.col(ts) < ntz(cutoff), F.lit("train")).otherwise(F.lit("test"))
    )


def pooled_metrics(df: DataFrame, actual: str = "demand", forecast: str | Column = "lag_168") -> DataFrame:
    """One row: mae, rmse, wape, scored_rows and missing_rows of one forecast."""
    return df.agg(*M.metric_columns(actual, forecast))


def compare_forecasts(
    df: DataFrame,
    forecasts: Mapping[str, str | Column],
    baseline: str,
    actual: str = "demand",
    group: Sequence[str] = (),
) -> DataFrame:
    """One row per named forecast (per ``group``) with pooled metrics and MAE gain over ``baseline``.

    All metrics come from a single aggregation; each result row is then
    turned into one row per model.
    """
    if baseline not in forecasts:
        raise ValueError(f"baseline {baseline!r} is not among the forecasts {list(forecasts)}")
    aggs = []
    for i, (_, col) in enumerate(forecasts.items()):
        aggs.extend(M.metric_columns(actual, col, prefix=f"m{i}_"))
    return comparison_rows(df.groupBy(*group).agg(*aggs), list(forecasts), baseline, group)


def comparison_rows(wide: DataFrame, forecasts: Sequence[str], baseline: str, group: Sequence[str] = ()) -> DataFrame:
    """One row per forecast from rows whose metrics start with ``m0_``, ``m1_`` and so on."""
    per_model = F.array(
        *[
            F.struct(
                F.lit(name).alias("model"),
                F.col(f"m{i}_mae").alias("mae"),
                F.col(f"m{i}_rmse").alias("rmse"),
                F.col(f"m{i}_wape").alias("wape"),
                F.col(f"m{i}_scored_rows").alias("scored_rows"),
                F.col(f"m{i}_missing_rows").alias("missing_rows"),
            )
            for i, name in enumerate(forecasts)
        ]
    )
    b = forecasts.index(baseline)
    rows = wide.select(*group, F.col(f"m{b}_mae").alias("baseline_mae"), F.inline(per_model))
    return rows.select(
        *group,
        "model",
        "mae",
        "rmse",
        "wape",
        "scored_rows",
        "missing_rows",
        M.improvement_pct("baseline_mae", "mae").alias("mae_improvement_pct"),
    )


def series_errors(
    df: DataFrame,
    forecast: str | Column,
    actual: str = "demand",
    keys: Sequence[str] = ("series_id",),
    scored_only: bool = False,
) -> DataFrame:
    """Per key: ``average_actual_demand`` and ``mean_absolute_error`` of a forecast.

    With ``scored_only`` the average demand covers only cells whose forecast
    is present; otherwise it covers every row of the key.
    """
    ok = M.scored(actual, forecast)
    y = F.col(actual).cast("double")
    avg_actual = F.avg(F.when(ok, y)) if scored_only else F.avg(y)
    out = df.groupBy(*keys).agg(
        avg_actual.alias("average_actual_demand"),
        F.avg(F.when(ok, M.absolute_error(actual, forecast))).alias("mean_absolute_error"),
        F.count_if(ok).alias("_scored"),
    )
    if scored_only:
        out = out.where(F.col("_scored") > 0)
    return out.drop("_scored")


def worst_series(
    errors: DataFrame,
    k: int = 15,
    by: str = "mean_absolute_error",
    key: str = "series_id",
    group: Sequence[str] = (),
    tie_digits: int = 9,
) -> DataFrame:
    """The ``k`` keys with the largest error, ranked from 1 (per ``group`` if given).

    Ties are judged on the error rounded to ``tie_digits`` and broken by the
    smaller key.  Without groups this is a top-k (each task keeps its own k
    best, then they are merged), so only k rows ever meet in one place.
    """
    order = [F.desc_nulls_last(F.round(F.col(by), tie_digits)), F.asc(key)]
    if not group:
        top = errors.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        w = Window.partitionBy(*group).orderBy(*order)
        ranked = errors.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def rolling_origin_metrics(
    features: DataFrame,
    origins: Sequence,
    horizon_hours: int = 168,
    forecast: str = "lag_168",
    actual: str = "demand",
) -> DataFrame:
    """Pooled metrics of one forecast for each origin ``o`` over ``[o, o + horizon)``.

    Each row is tagged with every origin whose window holds it (a small
    generator, no join), and one aggregation scores all origins at once.
    """
    origin_values = sorted(parse_bound(o) for o in origins)
    arr = F.array(*[ntz(o) for o in origin_values])
    ts = F.col("bucket_ts")
    covering = F.filter(arr, lambda o: (ts >= o) & (ts < plus_hours(o, horizon_hours)))
    tagged = features.where((ts >= ntz(origin_values[0])) & (ts < plus_hours(ntz(origin_values[-1]), horizon_hours)))
    tagged = tagged.select(F.explode(covering).alias("origin"), actual, forecast)
    return (
        tagged.groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("testing_rows"),
            M.mae(actual, forecast).alias("mae"),
            M.rmse(actual, forecast).alias("rmse"),
            M.wape(actual, forecast).alias("wape"),
        )
        .orderBy("origin")
    )
