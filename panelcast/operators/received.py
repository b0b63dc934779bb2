"""Features from the events that had been received by each hour.

Live, an hour's forecast can only use events that have arrived.  So one past hour can
have different counts in different rows, growing as late events come in.  Each event
is received in time for an hour or it isn't, which turns the features into sums:

* A lag of ``n`` hours counts an hour's events received within ``n`` hours.
* A trailing sum over ``n`` hours is what had been received so far, less those of it
  that lie more than ``n`` hours back.  Both are running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import floor_hour, ntz, plus_hours
from panelcast.operators.features import DEFAULT_LAGS, DEFAULT_WINDOWS, calendar_columns, cyclical_columns, feature_columns, series_window
from panelcast.operators.panel import densify
from panelcast.operators.validation import EventRules, valid_events


def counts_by_arrival(events: DataFrame, rules: EventRules, arrival_col: str, hours: Sequence = ()) -> DataFrame:
    """(series_id, bucket_ts, known_ts, n): valid events by their hour and the first hour that knows them.

    An event received exactly on an hour isn't known to that hour yet.  If only some
    ``hours`` matter, ``known_ts`` is the first of them that knows the event, or null if
    none does.  That leaves far fewer counts when events arrive at many different hours.
    """
    bucket = floor_hour(F.col(rules.ts_col))
    known = plus_hours(F.greatest(floor_hour(F.col(arrival_col)), bucket), 1)
    if hours:
        known = F.coalesce(*[F.when(known <= ntz(h), ntz(h)) for h in sorted(hours)])
    valid = valid_events(events, rules)
    return valid.groupBy(F.col(rules.key_col).alias("series_id"), bucket.alias("bucket_ts"), known.alias("known_ts")).agg(F.count("*").alias("n"))


def received_features(
    events: DataFrame, rules: EventRules, arrival_col: str = "ingest_ts", lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS
) -> DataFrame:
    """The feature table with lags and trailing means of events received before each row's hour.

    ``demand`` is the final count.  Every series has a row for each hour of the period
    that has full lags and windows before it.
    """
    counts = counts_by_arrival(events, rules, arrival_col)
    bucket, known = F.col("bucket_ts"), F.col("known_ts")
    changes = [(bucket, {"demand": F.lit(True), **{f"within_{n}": known <= plus_hours(bucket, n) for n in lags}}), (known, {"came": F.lit(True)})]
    changes += [(F.greatest(known, plus_hours(bucket, n + 1)), {f"left_{n}": F.lit(True)}) for n in windows]
    values = [name for _, counted in changes for name in counted]
    rows = [
        F.struct(hour.alias("hour"), *[F.when(counted.get(v, F.lit(False)), F.col("n")).otherwise(0).alias(v) for v in values])
        for hour, counted in changes
    ]
    hourly = counts.select("series_id", F.inline(F.array(*rows))).where(F.col("hour") < ntz(rules.end))
    hourly = hourly.groupBy("series_id", F.col("hour").alias("bucket_ts")).agg(*[F.sum(v).alias(v) for v in values])
    panel = densify(hourly, rules.start, rules.end, values=values)

    order = series_window()
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    columns = {f"lag_{n}": F.lag(f"within_{n}", n).over(order) for n in lags}
    columns |= {f"rolling_mean_{n}": F.sum(F.col("came") - F.col(f"left_{n}")).over(so_far) / F.lit(float(n)) for n in windows}
    rows = panel.withColumns(calendar_columns() | cyclical_columns() | columns)
    return rows.where(bucket >= plus_hours(ntz(rules.start), max(*lags, *windows))).select(*feature_columns(lags, windows))
