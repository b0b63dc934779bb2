"""Storage jobs: how stages hand tables to each other and how stored tables change.

* Parquet round trip: a stage's output is written, replacing what was there,
  and the next stage reads it back with the stored schema.
* Day partitions: the panel stored with one folder per calendar day, so a
  filter on the day reads only the matching folders.
* CSV and JSON round trips for the small report tables, read back with
  declared schemas.
* Restart safety: the panel is published as a new committed version, so a
  stopped run leaves nothing visible and a rerun leaves one clean copy.
* Late-data merge: late-arriving trips update only the stored day folders
  they touch and add the series they introduce.
* Settings change: a stored panel moves to another period or key range by reading
  only the trips it lacks.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.metrics import mae, rmse, wape
from panelcast.functions.time import ntz
from panelcast.operators.panel import PANEL_COLUMNS, bucket_counts, densify, list_series
from panelcast.operators.validation import EventRules, valid_events
from panelcast.plans import common, evaluate, prepare
from panelcast.plans.common import TRIPS_JOB, ForecastJob
from panelcast.session import job_dir
from panelcast.sources import store
from panelcast.sources.panel_store import merge_cells, read_panel, write_version
from panelcast.sources.tables import read_trips

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("bucket_ts", T.TimestampNTZType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("demand", T.LongType()),
    ]
)

COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("wape", T.DoubleType()),
        T.StructField("mae_improvement_pct", T.DoubleType()),
    ]
)

METRIC_STRUCT = T.StructType(
    [
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("wape", T.DoubleType()),
    ]
)

METRICS_DOCUMENT = T.StructType(
    [
        T.StructField("test_start_date", T.StringType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("testing_rows", T.LongType()),
        T.StructField("baseline", METRIC_STRUCT),
        T.StructField("model", METRIC_STRUCT),
    ]
)


def panel_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly panel as Parquet, replacing earlier output, and read it back."""
    path = f"{job_dir(spark, 'panel_parquet_roundtrip', data_dir)}/panel"
    store.write_parquet(common.panel(spark, data_dir), path)
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def with_bucket_date(panel: DataFrame) -> DataFrame:
    return panel.withColumn("bucket_date", F.to_date("bucket_ts")).select("bucket_date", *PANEL_COLUMNS)


def read_panel_days(spark: SparkSession, path: str, days=None) -> DataFrame:
    """Read a day-partitioned panel; a filter on ``bucket_date`` prunes folders."""
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col("bucket_date").isin([F.lit(d).cast("date") for d in days]))
    return df.select("bucket_date", *PANEL_COLUMNS)


def panel_by_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel with one folder per calendar day and read the whole table back."""
    path = f"{job_dir(spark, 'panel_by_day_partitions', data_dir)}/panel"
    dated = with_bucket_date(common.panel(spark, data_dir))
    store.write_parquet(dated.hint("rebalance", "bucket_date"), path, partition_by=["bucket_date"])
    return read_panel_days(spark, path)


def comparison_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model comparison as CSV with a header and read it back with declared types."""
    path = f"{job_dir(spark, 'comparison_csv_roundtrip', data_dir)}/comparison"
    store.write_csv(evaluate.model_comparison(spark, data_dir), path)
    return store.read_csv(spark, path, COMPARISON_SCHEMA)


def metrics_document(
    spark: SparkSession, data_dir: str, model_forecast: str = "rolling_mean_24", job: ForecastJob = TRIPS_JOB
) -> DataFrame:
    """The nested metrics document for a forecast column, from one aggregation over the features."""
    feats = common.features(spark, data_dir, job)
    c = ntz(job.cutoff)
    test_only = F.col("bucket_ts") >= c
    demand = F.when(test_only, F.col("demand"))
    return feats.agg(
        F.lit(job.cutoff[:10]).alias("test_start_date"),
        F.count_if(~test_only).alias("training_rows"),
        F.count_if(test_only).alias("testing_rows"),
        F.struct(
            mae(demand, job.baseline_col).alias("mae"),
            rmse(demand, job.baseline_col).alias("rmse"),
            wape(demand, job.baseline_col).alias("wape"),
        ).alias("baseline"),
        F.struct(
            mae(demand, model_forecast).alias("mae"),
            rmse(demand, model_forecast).alias("rmse"),
            wape(demand, model_forecast).alias("wape"),
        ).alias("model"),
    )


def metrics_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics document as JSON and read it back with the declared nested schema."""
    path = f"{job_dir(spark, 'metrics_json_roundtrip', data_dir)}/metrics"
    store.write_json(metrics_document(spark, data_dir), path)
    doc = store.read_json(spark, path, METRICS_DOCUMENT)
    return doc.select(
        "test_start_date",
        "training_rows",
        "testing_rows",
        F.struct(F.col("baseline.mae"), F.col("baseline.rmse"), F.col("baseline.wape")).alias("baseline"),
        F.struct(F.col("model.mae"), F.col("model.rmse"), F.col("model.wape")).alias("model"),
    )


def panel_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restart-safe panel job and return the one visible stored copy."""
    out = job_dir(spark, "panel_rerun_after_stop", data_dir)
    prepare.build_and_store_panel(spark, data_dir, out)
    return store.read_latest(spark, out)


LATE_SPLIT = "2025-01-29 00:00:00"


def late_trip_panel_upsert(spark: SparkSession, data_dir: str, split=LATE_SPLIT) -> DataFrame:
    """Build the panel from trips received before ``split``, then merge in the later ones.

    Counts of the later trips are added to the cells they touch, which are stored
    as a second version beside the first; a zone first seen in them gets all hours
    of the period.
    """
    rules = TRIPS_JOB.rules
    path = f"{job_dir(spark, 'late_trip_panel_upsert', data_dir)}/panel"
    trips = read_trips(spark, data_dir, [rules.ts_col, rules.key_col, "ingest_ts"])
    received = F.col("ingest_ts") < ntz(split)
    early = bucket_counts(valid_events(trips.where(received), rules), rules.ts_col, rules.key_col)
    first = with_bucket_date(densify(early, rules.start, rules.end)).withColumn("changed", F.lit(False))
    write_version(first, path, 0)
    late = bucket_counts(valid_events(trips.where(~received), rules), rules.ts_col, rules.key_col)
    merge_cells(spark, path, late, rules.start, rules.end, additive=True, version=1)
    return read_panel(spark, path).select(*PANEL_COLUMNS, "changed")


def settings_note(rules: EventRules) -> str:
    """The period and key range of a stored panel, for its commit record."""
    return json.dumps({"start": str(rules.start), "end": str(rules.end), "key_range": rules.key_range})


def stored_settings(spark: SparkSession, path: str, rules: EventRules) -> EventRules:
    """``rules`` with the period and key range that the stored panel was built with."""
    note = json.loads(store.latest_commit(spark, path)["note"])
    return replace(rules, start=note["start"], end=note["end"], key_range=note["key_range"] and tuple(note["key_range"]))


def panel_with_settings(stored: DataFrame, old: EventRules, new: EventRules, events: DataFrame) -> DataFrame:
    """The panel that ``new`` asks for, from one built with ``old`` and the events that it lacks.

    Cells in both settings are taken over, so only events outside the old period or key
    range are counted.  A series stays if it has an event under the new settings.
    ``carried_over`` is true for cells that the stored panel had, zeros included.
    """
    hour, key = F.col("bucket_ts"), F.col("series_id")
    in_both = (hour >= ntz(new.start)) & (hour < ntz(new.end))
    if new.key_range is not None:
        in_both = in_both & key.between(*new.key_range)
    kept = stored.where(in_both)
    lacking = events.where(new.is_valid() & ~(old.in_period() & old.in_key_range()))
    counts = kept.where("demand > 0").select(*PANEL_COLUMNS).unionByName(bucket_counts(lacking, new.ts_col, new.key_col))
    known = list_series(kept).withColumn("known", F.lit(True))
    carried = F.col("known").isNotNull() & (hour >= ntz(old.start)) & (hour < ntz(old.end))
    panel = densify(counts, new.start, new.end).join(known, "series_id", "left")
    return panel.select(*PANEL_COLUMNS, carried.alias("carried_over"))


def change_panel_settings(spark: SparkSession, path: str, new: EventRules, events: DataFrame) -> DataFrame:
    """Bring the stored panel in line with new settings, as its next version, and read it back."""
    old = stored_settings(spark, path, new)
    moved = panel_with_settings(store.read_latest(spark, path), old, new, events)
    return spark.read.parquet(store.publish(moved, path, note=settings_note(new)))


FIRST_SETTINGS = replace(TRIPS_JOB.rules, start="2025-01-01 00:00:00", end="2025-01-25 00:00:00", key_range=(1, 263))
NEXT_SETTINGS = replace(TRIPS_JOB.rules, start="2025-01-08 00:00:00", end="2025-02-01 00:00:00", key_range=(1, 265))


def panel_settings_change(
    spark: SparkSession, data_dir: str, first: EventRules = FIRST_SETTINGS, then: EventRules = NEXT_SETTINGS
) -> DataFrame:
    """Store the panel with one period and zone range, then move it to others."""
    path = f"{job_dir(spark, 'panel_settings_change', data_dir)}/panel"
    store.publish(common.panel(spark, data_dir, TRIPS_JOB.with_(rules=first)), path, note=settings_note(first))
    return change_panel_settings(spark, path, then, read_trips(spark, data_dir, [then.ts_col, then.key_col]))
