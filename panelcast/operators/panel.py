"""From valid events to a dense hourly panel.

Plan shape, chosen for large inputs:

* ``bucket_counts`` groups on (key, hour).  Spark aggregates each map task's
  rows first, so only one partial count per cell and task crosses the
  network, and a hot key is spread over its hours instead of landing in one
  task.
* ``densify`` puts each key's non-empty hours in order and lets every one of
  them generate the empty hours up to the next with ``explode(sequence(...))``:
  no join, no second scan of the events, and work in proportion to the panel.
* The panel comes out hash partitioned by key.  Window functions over a
  series need exactly that, so lags and trailing means add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import floor_hour, hour_sequence, ntz, plus_hours
from panelcast.operators.validation import EventRules, valid_events

PANEL_COLUMNS = ["bucket_ts", "series_id", "demand"]


def bucket_counts(valid: DataFrame, ts_col: str, key_col: str) -> DataFrame:
    """Count events per (wall-clock hour, key); non-empty cells only."""
    return (
        valid.groupBy(floor_hour(F.col(ts_col)).alias("bucket_ts"), F.col(key_col).alias("series_id"))
        .agg(F.count(F.lit(1)).alias("demand"))
        .select(*PANEL_COLUMNS)
    )


def list_series(df: DataFrame, col: str = "series_id") -> DataFrame:
    """Distinct keys of a table, as the one column ``series_id``."""
    return df.select(F.col(col).alias("series_id")).distinct()


def series_hour_grid(keys: DataFrame, start, end) -> DataFrame:
    """Every key crossed with every hour of ``[start, end)``, generated per key row."""
    return keys.select(F.explode(hour_sequence(start, end)).alias("bucket_ts"), "series_id")


def densify(
    counts: DataFrame, start, end, keys: DataFrame | None = None, values: Sequence[str] = ("demand",)
) -> DataFrame:
    """Fill every (key, hour) cell of the period; cells without events get demand 0.

    Each non-empty cell also gives the empty hours up to the key's next one, and a
    key's first cell those from the start of the period.  The result is hash
    partitioned by ``series_id``, which the series windows reuse.  ``counts`` must
    hold only cells inside the period, each once.  ``keys`` adds keys without any
    count; by default the keys are those of ``counts``.  ``values`` are the columns to fill.
    """
    if keys is not None:
        silent = keys.select("series_id").distinct().join(list_series(counts), "series_id", "left_anti")
        silent = silent.select(ntz(start).alias("bucket_ts"), "series_id", *[F.lit(0).cast("long").alias(v) for v in values])
        counts = counts.select(*silent.columns).unionByName(silent)
    series = Window.partitionBy("series_id").orderBy("bucket_ts")
    first = F.when(F.lag("bucket_ts").over(series).isNull(), ntz(start)).otherwise(F.col("bucket_ts"))
    last = plus_hours(F.coalesce(F.lead("bucket_ts").over(series), ntz(end)), -1)
    spans = counts.select("series_id", *values, F.col("bucket_ts").alias("counted"), first.alias("first"), last.alias("last"))
    hours = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("bucket_ts")
    filled = [F.when(F.col("bucket_ts") == F.col("counted"), F.col(v)).otherwise(0).alias(v) for v in values]
    return spans.select("series_id", *values, "counted", hours).select("bucket_ts", "series_id", *filled)


def build_panel(events: DataFrame, rules: EventRules) -> DataFrame:
    """Valid events to a dense panel: one row per observed key and hour of the period."""
    valid = valid_events(events, rules)
    counts = bucket_counts(valid, rules.ts_col, rules.key_col)
    return densify(counts, rules.start, rules.end)


def order_by_time(panel: DataFrame) -> DataFrame:
    """Panel order for output: hour, then key.  Applied at the sink only."""
    return panel.orderBy("bucket_ts", "series_id")
