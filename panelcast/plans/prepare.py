"""Prepare: raw trip records to a validated, gap-free hourly panel.

Jobs here take ``(spark, data_dir)`` where ``data_dir`` holds the raw tables
(``trips.parquet``, ...), and return DataFrames.  Jobs that store a table
write it under the session's shared folder (see ``panelcast.session``).
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import ntz
from panelcast.operators.features import add_features, is_complete
from panelcast.operators.panel import order_by_time, series_hour_grid
from panelcast.operators.validation import tag_rejects
from panelcast.plans import common
from panelcast.plans.common import TRIPS_JOB, ForecastJob
from panelcast.session import job_dir
from panelcast.sources import store
from panelcast.sources.tables import read_raw

log = logging.getLogger(__name__)


def valid_trips(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Valid trip records: pickup time and zone present, inside the period and zone range.

    Only ``pickup_ts`` and ``pickup_zone`` are read; repeated records are
    kept, since every record counts as demand.
    """
    return common.valid(spark, data_dir, job)


def quarantine_rejects(spark: SparkSession, data_dir: str, out: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Write every invalid record with the first rule it breaks to ``out``; return the counts.

    The scan keeps only invalid records (the negated validity test goes to
    the Parquet reader), tags each with its reason and writes them; the
    per-reason counts are then read from the small quarantine table.  Every
    reason gets a row, 0 when nothing broke it.
    """
    rules = job.rules
    rejects = tag_rejects(read_raw(spark, data_dir, job.table).where(~rules.is_valid()), rules)
    path = store.publish(rejects, out)
    stored = spark.read.parquet(path)
    reasons = spark.createDataFrame(
        [(i, r) for i, r in enumerate(rules.reject_reasons())],
        T.StructType([T.StructField("ord", T.IntegerType()), T.StructField("reason", T.StringType())]),
    )
    counted = stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return (
        reasons.join(counted, "reason", "left")
        .select("reason", F.coalesce("rejected_rows", F.lit(0).cast("long")).alias("rejected_rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def trip_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected trip records per first broken rule; the records go to a quarantine table."""
    return quarantine_rejects(spark, data_dir, job_dir(spark, "trip_quarantine", data_dir))


def hourly_trip_counts(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Valid pickups per zone and wall-clock hour, non-empty cells only."""
    return common.counts(spark, data_dir, job)


def active_zones(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Zones with at least one valid trip, ascending."""
    return common.series(spark, data_dir, job).orderBy("series_id")


def zone_hour_grid(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Every active zone crossed with every hour of the period (no demand column)."""
    keys = common.series(spark, data_dir, job)
    return series_hour_grid(keys, job.rules.start, job.rules.end).select("series_id", "bucket_ts")


@dataclass
class PanelBuild:
    """A stored panel with the row counts of the run that built it."""

    panel: DataFrame
    path: str
    raw_rows: int
    valid_rows: int
    panel_rows: int


def build_and_store_panel(
    spark: SparkSession, data_dir: str, out: str, job: ForecastJob = TRIPS_JOB, tag: str = ""
) -> PanelBuild:
    """Build the dense panel from raw events and publish it, written in (hour, key) order.

    The total demand of the panel is the number of valid events, so it is observed
    with the panel's rows while they are written.  All events are counted without
    reading a column.  The counts are logged and kept in the table's commit record.
    """
    written = Observation("panel")
    panel = order_by_time(common.panel(spark, data_dir, job)).observe(
        written, F.count(F.lit(1)).alias("panel_rows"), F.sum("demand").alias("valid_rows")
    )
    raw_rows = read_raw(spark, data_dir, job.table).count()
    path = store.publish(
        panel,
        out,
        tag=tag,
        note=lambda: json.dumps({"raw_rows": raw_rows, **written.get}, sort_keys=True),
    )
    build = PanelBuild(
        panel=spark.read.parquet(path),
        path=path,
        raw_rows=raw_rows,
        valid_rows=int(written.get["valid_rows"] or 0),
        panel_rows=int(written.get["panel_rows"]),
    )
    log.info(
        "panel %s: raw=%d valid=%d panel=%d", out, build.raw_rows, build.valid_rows, build.panel_rows
    )
    return build


def hourly_demand_panel(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Gap-free hourly pickups per zone over the period, stored and read back.

    Panels with other settings than the default month and zones are stored apart.
    """
    source = data_dir if job == TRIPS_JOB else f"{data_dir}|{job}"
    out = job_dir(spark, "hourly_demand_panel", source)
    return build_and_store_panel(spark, data_dir, out, job).panel


def panel_row_audit(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Row counts at each stage: raw, valid, panel, feature, training and test rows.

    A single aggregation over the feature columns (warm-up rows still in) counts
    panel rows, their total demand, which is the number of valid events, complete
    feature rows and their split at the cutoff.
    """
    panel = common.panel(spark, data_dir, job)
    feats = add_features(panel, job.lags, job.windows)
    complete = is_complete(feats)
    c = ntz(job.cutoff)
    row = feats.agg(
        F.coalesce(F.sum("demand"), F.lit(0)).alias("valid_rows"),
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_if(complete).alias("feature_rows"),
        F.count_if(complete & (F.col("bucket_ts") < c)).alias("training_rows"),
        F.count_if(complete & (F.col("bucket_ts") >= c)).alias("testing_rows"),
    ).first()
    counts = {"raw_rows": read_raw(spark, data_dir, job.table).count(), **row.asDict()}
    cols = ["raw_rows", "valid_rows", "panel_rows", "feature_rows", "training_rows", "testing_rows"]
    schema = T.StructType([T.StructField(name, T.LongType()) for name in cols])
    return spark.createDataFrame([tuple(int(counts[name]) for name in cols)], schema)
