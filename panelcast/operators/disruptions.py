"""Hours in which demand broke off or shot up everywhere, and forecasts that skip them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import ntz, parse_bound, plus_hours
from panelcast.operators.features import add_lags


def median(values: Column) -> Column:
    """Of an array; the mean of the two middle values where their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, F.floor((n + d) / 2).cast("int")).cast("double") for d in (-1, 0))
    return F.when(n > 0, (low + high) / 2)


def disrupted_hours(panel: DataFrame, before) -> DataFrame:
    """(bucket_ts, total, usual_total, disrupted) of every hour before ``before``.

    An hour's usual total is the median over the other hours with its weekday and hour
    of day.  It is disrupted below half or above twice that.  An hour without others of
    its kind has no usual total and isn't disrupted.
    """
    totals = panel.where(F.col("bucket_ts") < ntz(before)).groupBy("bucket_ts").agg(F.sum("demand").alias("total"))
    alike = Window.partitionBy(F.weekday("bucket_ts"), F.hour("bucket_ts"))
    others = F.filter("alike", lambda x: x["bucket_ts"] != F.col("bucket_ts"))
    rows = totals.withColumn("alike", F.collect_list(F.struct("bucket_ts", "total")).over(alike))
    rows = rows.select("bucket_ts", "total", median(F.transform(others, lambda x: x["total"])).alias("usual_total"))
    off = (F.col("total") * 2 < F.col("usual_total")) | (F.col("total") > F.col("usual_total") * 2)
    return rows.withColumn("disrupted", F.coalesce(off, F.lit(False)))


def undisrupted_baseline(panel: DataFrame, hours: DataFrame, start, cutoff, season: int = 168) -> DataFrame:
    """Seasonal-naive forecasts from ``cutoff`` on, as they are and from the latest season whose hour wasn't disrupted.

    ``hours`` tells which hours before the cutoff were.  Where all were, the latest
    season stands.  Only hours ``start`` to ``cutoff`` are history.  One row an hour says
    how many seasons to go back, and that many lags are there to choose from.
    """
    span = parse_bound(cutoff) - parse_bound(start)
    seasons = max(1, int(span.total_seconds() // 3600 // season))
    hour = F.col("bucket_ts")
    back = F.explode(F.sequence(F.lit(1), F.lit(seasons))).alias("back")
    fine = hours.where(~F.col("disrupted")).select(hour, back).select(plus_hours(hour, F.col("back") * season).alias("bucket_ts"), "back")
    latest = fine.where(hour >= ntz(cutoff)).groupBy("bucket_ts").agg(F.min("back").alias("back"))
    lags = [season * i for i in range(1, seasons + 1)]
    rows = add_lags(panel, lags).where(hour >= ntz(cutoff)).join(latest, "bucket_ts", "left").na.fill(1, ["back"])
    return rows.select(
        "bucket_ts",
        "series_id",
        "demand",
        F.col(f"lag_{season}").cast("double").alias("baseline_prediction"),
        plus_hours(hour, -F.col("back") * season).alias("source_ts"),
        F.get(F.array(*[f"lag_{n}" for n in lags]), F.col("back") - 1).cast("double").alias("adjusted_prediction"),
    )
