"""Validation and densification on a small table of dirty events built here.

The events, including the broken ones, are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import floor_hour
from panelcast.operators.panel import build_panel, bucket_counts
from panelcast.operators.validation import EventRules, tag_rejects, valid_events

EVENTS = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("key", T.LongType())])
RULES = EventRules("ts", "key", "2025-01-01 00:00:00", "2025-01-01 03:00:00", key_range=(1, 263))


def dirty(spark):
    d = dt.datetime
    rows = [
        (d(2025, 1, 1, 0, 0), 1),
        (d(2025, 1, 1, 0, 59, 59, 999999), 1),
        (d(2025, 1, 1, 2, 30), 1),
        (d(2025, 1, 1, 1, 15), 263),
        (d(2025, 1, 1, 1, 15), 263),
        (d(2025, 1, 1, 3, 0), 1),
        (d(2024, 12, 31, 23, 59, 59), 7),
        (d(2025, 1, 1, 1, 0), 0),
        (d(2025, 1, 1, 1, 0), 264),
        (None, 1),
        (d(2025, 1, 1, 1, 0), None),
    ]
    return spark.createDataFrame(rows, EVENTS)


def test_dirty_events_counts(spark):
    events = dirty(spark)
    assert events.count() == 11
    assert valid_events(events, RULES).count() == 5
    panel = build_panel(events, RULES).orderBy("series_id", "bucket_ts").collect()
    assert len(panel) == 6
    assert [r.demand for r in panel if r.series_id == 1] == [2, 0, 1]
    assert [r.demand for r in panel if r.series_id == 263] == [0, 2, 0]
    assert {r.series_id for r in panel} == {1, 263}


def test_reject_reasons_follow_rule_order(spark):
    tagged = tag_rejects(dirty(spark), RULES).groupBy("reason").count().collect()
    counts = {r.reason: r["count"] for r in tagged}
    assert counts == {None: 5, "missing_ts": 1, "missing_key": 1, "outside_period": 2, "key_out_of_range": 2}


def test_panel_rows_are_keys_times_hours_and_total_is_valid_events(spark):
    events = dirty(spark)
    panel = build_panel(events, RULES)
    keys = panel.select("series_id").distinct().count()
    assert panel.count() == keys * 3
    assert panel.agg(F.sum("demand")).first()[0] == valid_events(events, RULES).count()


def test_floor_ignores_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30), 1)], EVENTS)
        assert df.select(floor_hour(F.col("ts"))).first()[0] == dt.datetime(2025, 3, 9, 2, 0)
        counts = bucket_counts(df, "ts", "key").first()
        assert counts.bucket_ts == dt.datetime(2025, 3, 9, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hour_spine_covers_the_half_open_period(spark):
    from panelcast.functions.time import hour_spine

    hours = [r.bucket_ts for r in hour_spine(spark, "2025-01-01", "2025-01-02").orderBy("bucket_ts").collect()]
    assert len(hours) == 24 and hours[0] == dt.datetime(2025, 1, 1) and hours[-1] == dt.datetime(2025, 1, 1, 23)
