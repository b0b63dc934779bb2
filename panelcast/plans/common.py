"""Configuration and shared steps of the hourly pickup-demand jobs.

``ForecastJob`` holds every setting the jobs use; the defaults describe the
monthly trip feed: January 2025, zones 1-263, a one-week holdout from
2025-01-25.  Each job takes the folder of raw tables and builds its plan
from these shared steps, so Catalyst sees one plan from the scan to the
result and prunes columns and pushes filters all the way to the files.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.boosted import BoostedTreeSettings
from panelcast.operators.evaluation import time_split
from panelcast.operators.features import DEFAULT_LAGS, DEFAULT_WINDOWS, build_features, model_inputs
from panelcast.operators.panel import bucket_counts, densify, list_series
from panelcast.operators.received import received_features
from panelcast.operators.validation import DISPATCH_RULES, TRIP_RULES, EventRules, valid_events
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources.tables import read_raw


@dataclass(frozen=True)
class ForecastJob:
    """Settings of one forecasting job over one event table."""

    table: str = "trips"
    rules: EventRules = TRIP_RULES
    cutoff: str = "2025-01-25 00:00:00"
    lags: tuple[int, ...] = DEFAULT_LAGS
    windows: tuple[int, ...] = DEFAULT_WINDOWS
    season: int = 168
    model: BoostedTreeSettings = field(default_factory=BoostedTreeSettings)
    string_key: bool = False
    #: Whether features count only the events that had been received by each hour.
    as_received: bool = False
    arrival_col: str = "ingest_ts"

    def with_(self, **kw) -> "ForecastJob":
        return replace(self, **kw)

    @property
    def inputs(self) -> list[str]:
        return model_inputs(self.lags, self.windows)

    @property
    def baseline_col(self) -> str:
        return f"lag_{self.season}"


TRIPS_JOB = ForecastJob()
LIVE_JOB = ForecastJob(as_received=True)
DISPATCH_JOB = ForecastJob(table="dispatches", rules=DISPATCH_RULES, string_key=True, arrival_col="logged_ts")


def read_events(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Scan only the event time and key of the job's table, with declared types."""
    return read_raw(spark, data_dir, job.table, [job.rules.ts_col, job.rules.key_col])


def valid(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    return valid_events(read_events(spark, data_dir, job), job.rules)


def counts(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Non-empty (hour, key) cells with their event counts."""
    return bucket_counts(valid(spark, data_dir, job), job.rules.ts_col, job.rules.key_col)


def series(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Keys with at least one valid event; they define the panel's series."""
    return list_series(counts(spark, data_dir, job))


def panel(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """The dense hourly panel: every observed key times every hour of the period."""
    return densify(counts(spark, data_dir, job), job.rules.start, job.rules.end)


def features(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """The feature table, from final counts or from what had been received by each hour."""
    if job.as_received:
        events = read_raw(spark, data_dir, job.table, [job.rules.ts_col, job.rules.key_col, job.arrival_col])
        return received_features(events, job.rules, job.arrival_col, job.lags, job.windows)
    return build_features(panel(spark, data_dir, job), job.lags, job.windows)


def holdout(spark: SparkSession, data_dir: str, job: ForecastJob = TRIPS_JOB) -> DataFrame:
    """Test rows of the feature table: from the cutoff on."""
    return time_split(features(spark, data_dir, job), job.cutoff)[1]


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used before a table feeds several actions (model fitting, scoring,
    metrics), so an executor loss re-reads the checkpoint instead of
    recomputing from the raw scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
