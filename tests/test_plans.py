"""Physical plans: pushed filters, pruned columns, one window operator, no Python on the data path."""

from __future__ import annotations

import os

from panelcast.plans import common, evaluate, prepare


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filters_and_projection_reach_the_scan(spark, root):
    df = prepare.valid_trips(spark, os.path.join(root, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(pickup_ts), IsNotNull(pickup_zone)" in text
    assert "ReadSchema: struct<pickup_ts:timestamp_ntz,pickup_zone:bigint>" in text


def test_features_scan_once_and_add_no_shuffle(spark, root):
    feats = common.features(spark, os.path.join(root, "sf0.001"))
    text = plan_text(feats)
    assert text.count("FileScan parquet") == 1
    assert text.count("Window [") == 2  # one fills the gaps, one has all features
    assert text.count("Exchange hashpartitioning") == 2
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_worst_zones_is_a_take_ordered(spark, root):
    df = evaluate.worst_zones_last_week(spark, os.path.join(root, "sf0.001"))
    assert "TakeOrderedAndProject" in plan_text(df)


def test_counts_are_combined_map_side_before_the_shuffle(spark, root):
    text = plan_text(common.counts(spark, os.path.join(root, "sf0.001")))
    assert "partial_count(1)" in text
    assert text.index("Exchange hashpartitioning") < text.index("partial_count(1)")


def test_panel_does_not_depend_on_the_session_time_zone(spark, root):
    folder = os.path.join(root, "odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(common.features(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(common.features(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny


def test_the_period_reaches_the_panels_scan(spark, root):
    text = plan_text(common.panel(spark, os.path.join(root, "sf0.001")))
    assert "GreaterThanOrEqual(pickup_ts,2025-01-01T00:00)" in text.split("PushedFilters")[1]
