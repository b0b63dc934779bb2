"""Merging cell updates into a day-partitioned panel rewrites only the days they touch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelcast.operators.panel import densify
from panelcast.sources.panel_store import merge_cells, read_panel, write_version

START, END = "2025-01-01", "2025-01-04"
SCHEMA = "bucket_ts timestamp_ntz, series_id bigint, demand bigint"


def cells(spark, rows):
    return spark.createDataFrame([(dt.datetime(2025, 1, d, h), k, n) for d, h, k, n in rows], SCHEMA)


def stored(spark, rows):
    path = tempfile.mkdtemp(prefix="panel-store-test-") + "/panel"
    panel = densify(cells(spark, rows), START, END)
    write_version(panel.withColumn("bucket_date", F.to_date("bucket_ts")).withColumn("changed", F.lit(False)), path, 0)
    return path


def stored_files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_additive_merge_touches_one_day(spark):
    path = stored(spark, [(1, 5, 1, 2), (3, 7, 1, 1)])
    before = stored_files(path)
    merge_cells(spark, path, cells(spark, [(2, 4, 1, 3)]), START, END, additive=True, version=1)
    panel = {(r.series_id, r.bucket_ts): r for r in read_panel(spark, path).collect()}
    assert len(panel) == 72
    assert panel[(1, dt.datetime(2025, 1, 2, 4))].demand == 3 and panel[(1, dt.datetime(2025, 1, 2, 4))].changed
    assert panel[(1, dt.datetime(2025, 1, 1, 5))].demand == 2 and not panel[(1, dt.datetime(2025, 1, 1, 5))].changed
    assert before.items() <= stored_files(path).items()


def test_new_key_gets_every_hour_and_replacing_merge_is_idempotent(spark):
    path = stored(spark, [(1, 5, 1, 2)])
    update = cells(spark, [(3, 1, 9, 4), (1, 5, 1, 6)])
    merge_cells(spark, path, update, START, END, additive=False, version=1)
    merge_cells(spark, path, update, START, END, additive=False, version=2)
    rows = read_panel(spark, path).collect()
    assert len(rows) == 2 * 72
    by_key = {(r.series_id, r.bucket_ts): r.demand for r in rows}
    assert by_key[(9, dt.datetime(2025, 1, 3, 1))] == 4 and by_key[(9, dt.datetime(2025, 1, 1, 0))] == 0
    assert by_key[(1, dt.datetime(2025, 1, 1, 5))] == 6
    assert sum(by_key.values()) == 10


def test_a_merge_that_stopped_midway_is_replaced(spark):
    path = stored(spark, [(1, 5, 1, 2)])
    update = cells(spark, [(1, 5, 1, 3), (2, 0, 8, 1)])
    for _ in range(2):  # the second run finds what the first had written
        merge_cells(spark, path, update, START, END, additive=True, version=1)
        rows = {(r.series_id, r.bucket_ts): r.demand for r in read_panel(spark, path).collect()}
        assert len(rows) == 2 * 72 and sum(rows.values()) == 6 and rows[(1, dt.datetime(2025, 1, 1, 5))] == 5
