"""Streaming jobs on a small trip feed written here as several files, one per micro-batch.

The trip rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.sources.tables import TRIPS
from panelcast.streaming import jobs

T0 = dt.datetime(2025, 1, 10)


@pytest.fixture(autouse=True)
def one_file_a_batch(spark):
    spark.conf.set("panelcast.stream.batch.bytes", "1")
    yield
    spark.conf.unset("panelcast.stream.batch.bytes")


def trip(i, pickup, zone, ingest):
    return (i, 1, pickup, pickup, zone, zone, 1.0, 1.0, 1, 1.0, 0.0, 1.0, "N", ingest)


def write_feed(spark, folder, batches):
    path = os.path.join(folder, "trips.parquet")
    for rows in batches:
        spark.createDataFrame(rows, TRIPS).coalesce(1).write.mode("append").parquet(path)
    return path


def feed(spark):
    h = dt.timedelta(hours=1)
    first = [
        trip(1, T0 + 0.5 * h, 5, T0 + 1 * h),
        trip(1, T0 + 0.5 * h, 5, T0 + 1 * h),  # re-sent copy
        trip(2, T0 + 0.2 * h, 6, T0 + 2 * h),
    ]
    second = [
        trip(3, T0 + 0.7 * h, 5, T0 + 96 * h),  # late but within the allowed lateness
        trip(4, T0 + 0.1 * h, 6, T0 + 98 * h),  # beyond the allowed lateness
        trip(5, None, 6, T0 + 99 * h),
    ]
    third = [trip(6, T0 + 100 * h, 7, T0 + 101 * h)]
    return [first, second, third]


def test_counts_across_batches_and_restart(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    write_feed(spark, folder, feed(spark))
    got = {(r.series_id, r.bucket_ts): r.demand for r in jobs.stream_hourly_counts(spark, folder).collect()}
    assert got == {(5, T0): 3, (6, T0): 1, (7, T0 + dt.timedelta(hours=100)): 1}
    again = {(r.series_id, r.bucket_ts): r.demand for r in jobs.stream_hourly_counts(spark, folder).collect()}
    assert again == got


def test_restart_picks_up_only_new_files(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    batches = feed(spark)
    write_feed(spark, folder, batches[:1])
    dedup = jobs.stream_dedup_trips(spark, folder)
    assert sorted(r.trip_id for r in dedup.collect()) == [1, 2]
    write_feed(spark, folder, batches[1:])
    dedup = jobs.stream_dedup_trips(spark, folder)
    ids = [r.trip_id for r in dedup.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6]


def test_late_arrivals_measure_every_valid_trip(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    write_feed(spark, folder, feed(spark))
    rows = {(r.series_id, r.bucket_date): r for r in jobs.stream_late_arrivals(spark, folder).collect()}
    zone5 = rows[(5, T0.date())]
    assert (zone5.valid_trips, zone5.late_trips) == (3, 1)
    assert zone5.max_lateness_seconds == 95 * 3600
    zone6 = rows[(6, T0.date())]
    assert (zone6.valid_trips, zone6.late_trips, zone6.max_lateness_seconds) == (2, 1, 97 * 3600)


def test_dense_panel_from_stream_fills_late_zones_back(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    write_feed(spark, folder, feed(spark))
    panel = jobs.stream_dense_panel(spark, folder)
    assert panel.count() == 3 * 744
    assert panel.agg(F.sum("demand")).first()[0] == 6
    zone7 = panel.where("series_id = 7").orderBy("bucket_ts").first()
    assert zone7.bucket_ts == dt.datetime(2025, 1, 1) and zone7.demand == 0


def test_a_hot_copy_group_is_delivered_once(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    h = dt.timedelta(hours=1)
    hot = trip(7, T0, 5, T0 + h)
    batches = [
        [hot] * 200 + [trip(8, T0, 6, T0 + h)],
        [hot] * 150 + [trip(9, T0 + h, 6, T0 + h)],
    ]
    path = write_feed(spark, folder, batches[:1])
    spark.createDataFrame(batches[1], TRIPS).repartition(4).write.mode("append").parquet(path)
    ids = sorted(r.trip_id for r in jobs.stream_dedup_trips(spark, folder).collect())
    assert ids == [7, 8, 9]


def test_results_do_not_depend_on_how_the_feed_is_cut(spark):
    """Files far out of arrival order give the same counts and trips as a single one."""
    h = dt.timedelta(hours=1)
    rows = [trip(i, T0 + (i * 37 % 300) * h, 1 + i % 3, T0 + (i * 37 % 300 + 2) * h) for i in range(120)] * 2
    found = []
    for files in (1, 4, 16):
        folder = tempfile.mkdtemp(prefix="stream-test-")
        write_feed(spark, folder, [rows[i::files] for i in range(files)])
        counts = sorted(map(tuple, jobs.stream_hourly_counts(spark, folder).collect()))
        ids = sorted(r.trip_id for r in jobs.stream_dedup_trips(spark, folder).collect())
        assert sum(c[2] for c in counts) == 240 and ids == list(range(120))
        found.append(counts)
    assert found[0] == found[1] == found[2]
