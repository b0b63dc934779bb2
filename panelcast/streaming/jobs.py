"""Streaming jobs over the trip and dispatch feeds; each returns its stored result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.time import floor_hour, ntz, plus_hours
from panelcast.operators.features import add_lags
from panelcast.plans.common import DISPATCH_JOB, TRIPS_JOB, materialize
from panelcast.session import job_dir
from panelcast.sources import store
from panelcast.sources.panel_store import merge_cells, newest, read_panel, read_versions, write_version
from panelcast.streaming.feeds import maintain_counts, read_counts, read_feed, run_to_end, store_totals

ALLOWED_LATENESS_HOURS = 96


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, allowed_lateness_hours: int = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Hourly pickups per zone kept current as trips stream in; records later than allowed are dropped."""
    out = job_dir(spark, "stream_hourly_counts", data_dir)
    path = maintain_counts(spark, data_dir, "trips", TRIPS_JOB.rules, out, allowed_lateness_hours)
    return read_counts(spark, path)


def stream_dispatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests per stored base code kept current as requests stream in; none dropped."""
    out = job_dir(spark, "stream_dispatch_counts", data_dir)
    path = maintain_counts(spark, data_dir, "dispatches", DISPATCH_JOB.rules, out)
    return read_counts(spark, path, key_type="string")


def append_unique(path: str, key: str, arrival_col: str, schema: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores rows whose key isn't stored yet.

    Copies of a record are identical, so they have the same arrival date, and only
    the stored keys of the batch's dates are looked up.  Each batch is a version of
    its own, compared with earlier ones only; a replayed batch replaces itself.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        unique = materialize(batch.dropDuplicates([key]).withColumn("arrival_date", F.to_date(arrival_col)))
        dates = [r[0] for r in unique.select("arrival_date").distinct().collect()]
        stored = read_versions(batch.sparkSession, path, schema, before=batch_id).where(F.col("arrival_date").isin(dates))
        write_version(unique.join(stored.select(key), key, "left_anti"), path, batch_id, "arrival_date")

    return apply


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each trip_id once, in whatever order and batches the feed arrives."""
    path = f"{job_dir(spark, 'stream_dedup_trips', data_dir)}/trips"
    trips = read_feed(spark, data_dir, "trips")
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in trips.schema]
    schema = ", ".join([*columns, "arrival_date date"])
    run_to_end(trips.writeStream.foreachBatch(append_unique(path, "trip_id", "ingest_ts", schema)), f"{path}/_checkpoint")
    return read_versions(spark, path, schema).select(*trips.columns)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and pickup day: valid trips, trips more than an hour late, and the largest lateness.

    Lateness is arrival time minus the end of the pickup hour.  Nothing is
    dropped, since the point is to measure lateness; the state holds three
    running aggregates per (zone, day).
    """
    rules = TRIPS_JOB.rules
    out = job_dir(spark, "stream_late_arrivals", data_dir)
    trips = read_feed(spark, data_dir, "trips", [rules.ts_col, rules.key_col, "ingest_ts"])
    valid = trips.where(rules.is_valid())
    hour_end = plus_hours(floor_hour(F.col(rules.ts_col)), 1)
    late_us = F.timestamp_diff("MICROSECOND", hour_end, F.col("ingest_ts"))
    stats = valid.groupBy(
        F.col(rules.key_col).alias("series_id"), F.to_date(F.col(rules.ts_col)).alias("bucket_date")
    ).agg(
        F.count(F.lit(1)).alias("valid_trips"),
        F.count_if(late_us > F.lit(3_600_000_000)).alias("late_trips"),
        F.max(late_us).alias("max_lateness_us"),
    )
    path = f"{out}/lateness"
    writer = stats.writeStream.outputMode("update").foreachBatch(store_totals(path, ["series_id", "bucket_date"]))
    run_to_end(writer, f"{path}/_checkpoint")
    schema = "series_id bigint, valid_trips bigint, late_trips bigint, max_lateness_us bigint, bucket_date date"
    return newest(read_versions(spark, path, schema), ["series_id", "bucket_date"]).select(
        "series_id",
        "bucket_date",
        "valid_trips",
        "late_trips",
        F.floor(F.col("max_lateness_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"),
    )


def stream_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free hourly panel kept current from the trip stream.

    Each micro-batch's changed cells are added to the stored panel as a new
    version, and a zone seen for the first time gets every hour of the period,
    zero-filled back to the start.
    """
    rules = TRIPS_JOB.rules
    out = job_dir(spark, "stream_dense_panel", data_dir)
    panel_path = f"{out}/panel"

    def merge(s: SparkSession, updates: DataFrame, version: int) -> None:
        merge_cells(s, panel_path, updates, rules.start, rules.end, additive=False, version=version)

    maintain_counts(spark, data_dir, "trips", rules, out, after=merge, checkpoint=f"{panel_path}/_checkpoint")
    return read_panel(spark, panel_path).select("bucket_ts", "series_id", "demand")


HOLDOUT_START = "2025-01-25 00:00:00"


def running_baseline_error(panel: DataFrame, start: str = HOLDOUT_START, season: int = 168) -> DataFrame:
    """Per hour from ``start``: cells scored so far and the running MAE of the seasonal-naive forecast.

    Only one season of history before ``start`` is needed for the lags, so
    the work per call is bounded by keys x (holdout + season) hours.
    """
    recent = panel.where(F.col("bucket_ts") >= plus_hours(ntz(start), -season))
    lagged = add_lags(recent, (season,)).where(F.col("bucket_ts") >= ntz(start))
    err = F.abs(F.col("demand") - F.col(f"lag_{season}"))
    per_hour = lagged.groupBy("bucket_ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum(err).cast("double").alias("e")
    )
    upto = Window.orderBy("bucket_ts").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.select(
        "bucket_ts",
        F.sum("n").over(upto).alias("scored_rows"),
        (F.sum("e").over(upto) / F.sum("n").over(upto)).alias("running_mae"),
    )


def stream_baseline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running pooled error of the weekly baseline over the holdout week, updated per micro-batch.

    The stream keeps a day-partitioned dense panel current; after each
    batch the holdout week and the week before it are rescored and the
    scores published as the batch's version.
    """
    rules = TRIPS_JOB.rules
    out = job_dir(spark, "stream_baseline_scoring", data_dir)
    panel_path, score_path = f"{out}/panel", f"{out}/scores"

    def rescore(s: SparkSession, updates: DataFrame, version: int) -> None:
        merge_cells(s, panel_path, updates, rules.start, rules.end, additive=False, version=version)
        panel = read_panel(s, panel_path).select("bucket_ts", "series_id", "demand")
        store.publish(running_baseline_error(panel), score_path, version=version)

    maintain_counts(spark, data_dir, "trips", rules, out, after=rescore, checkpoint=f"{score_path}/_checkpoint")
    return store.read_latest(spark, score_path).orderBy("bucket_ts")
