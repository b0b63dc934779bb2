"""The daily forecast cycle on made-up trips: what is known when, and forecasts that never change."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from panelcast.plans import common, daily
from panelcast.plans.common import TRIPS_JOB
from panelcast.sources.tables import TRIPS

SMALL = TRIPS_JOB.with_(model=TRIPS_JOB.model.with_(trees=3, max_depth=2))
MIDNIGHT = dt.datetime(2025, 1, 25)
HOUR = dt.timedelta(hours=1)


def trip(pickup, zone, received):
    return (1, 1, pickup, pickup, zone, zone, 1.0, 1.0, 1, 1.0, 0.0, 1.0, "N", received)


def regular_trips():
    """One trip an hour in zone 1 and two in zone 2 over the month, received half an hour later."""
    start = dt.datetime(2025, 1, 1, 0, 10)
    return [trip(start + i * HOUR, zone, start + (i + 0.5) * HOUR) for i in range(744) for zone in (1, 2, 2)]


def late_trips():
    week_before = MIDNIGHT - 168 * HOUR
    return [
        trip(week_before + 5 * HOUR, 1, MIDNIGHT),  # received exactly at the first midnight: known from the second on
        trip(week_before + 6 * HOUR, 1, MIDNIGHT - dt.timedelta(microseconds=1)),  # known at the first
        trip(week_before + 7 * HOUR, 3, MIDNIGHT + 2 * HOUR),  # a zone first heard of on the first day
    ]


def store_trips(spark, folder, rows):
    spark.createDataFrame(rows, TRIPS).coalesce(1).write.mode("append").parquet(f"{folder}/trips.parquet")


def test_forecasts_know_only_what_had_arrived_and_stay_as_issued(spark):
    folder, out = tempfile.mkdtemp(prefix="daily-test-"), tempfile.mkdtemp(prefix="daily-out-")
    store_trips(spark, folder, regular_trips() + late_trips())
    issues = [MIDNIGHT, MIDNIGHT + 24 * HOUR]
    first = daily.issue_forecasts(spark, folder, issues[:1], out, job=SMALL).collect()
    assert len(first) == 2 * 24 and {r.series_id for r in first} == {1, 2}
    baseline = {(r.series_id, r.bucket_ts): r.baseline_prediction for r in first}
    assert baseline[1, MIDNIGHT + 5 * HOUR] == 1 and baseline[1, MIDNIGHT + 6 * HOUR] == 2 and baseline[2, MIDNIGHT] == 2
    assert all(r.model_prediction >= 0 for r in first)

    store_trips(spark, folder, [trip(MIDNIGHT - 3 * HOUR, 1, MIDNIGHT + HOUR)] * 50)
    both = daily.issue_forecasts(spark, folder, issues, out, job=SMALL).collect()
    assert sorted(r for r in both if r.issued_ts == MIDNIGHT) == sorted(first)
    second = {(r.series_id, r.bucket_ts): r for r in both if r.issued_ts == issues[1]}
    assert len(second) == 3 * 24 and min(t for _, t in second) == issues[1]
    assert second[1, issues[1] + 21 * HOUR].baseline_prediction == 1

    # Had the late trips been there all along, the first day's forecasts would be the same.
    anew = daily.issue_forecasts(spark, folder, issues[:1], tempfile.mkdtemp(prefix="daily-out-"), job=SMALL).collect()
    def key(r):
        return r.series_id, r.bucket_ts

    assert [r.model_prediction for r in sorted(anew, key=key)] == pytest.approx([r.model_prediction for r in sorted(first, key=key)])


def test_cycle_sets_forecasts_against_final_demand(spark):
    folder = tempfile.mkdtemp(prefix="daily-test-")
    store_trips(spark, folder, regular_trips() + late_trips() + [trip(MIDNIGHT + HOUR, 1, MIDNIGHT + 90 * HOUR)])
    found = daily.daily_forecast_cycle(spark, folder, days=2, job=SMALL)
    assert found.columns == ["issued_ts", "bucket_ts", "series_id", "demand", "baseline_prediction", "model_prediction"]
    demand = {(r.series_id, r.bucket_ts): r.demand for r in found.collect()}
    assert demand[1, MIDNIGHT + HOUR] == 2 and demand[2, MIDNIGHT + HOUR] == 2 and len(demand) == 48 + 72


def test_events_are_read_once_and_counted_by_the_issues_that_know_them(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="daily-test-")
    hour = MIDNIGHT - 30 * HOUR
    arrivals = [hour + i * HOUR for i in range(90)]  # one event of the same hour arrives in each of 90 hours
    store_trips(spark, folder, regular_trips() + [trip(hour, 5, at) for at in arrivals])
    reads, read_raw = [], daily.read_raw
    monkeypatch.setattr(daily, "read_raw", lambda *a: reads.append(a) or read_raw(*a))
    monkeypatch.setattr(common, "read_raw", lambda *a: reads.append(a) or read_raw(*a))

    counts = daily.issue_counts(spark, folder, [MIDNIGHT, MIDNIGHT + 24 * HOUR], SMALL)
    found = {r.known_ts: r.n for r in counts.where("series_id = 5").collect()}
    assert found == {MIDNIGHT: 30, MIDNIGHT + 24 * HOUR: 24, None: 36}

    reads.clear()
    cycle = daily.daily_forecast_cycle(spark, folder, days=2, job=SMALL)
    assert cycle.where("series_id = 5").count() == 48 and len(reads) == 1
