"""Declared schemas and scans of the raw input tables.

Raw tables are always read with a declared schema and only the columns a job
needs, so the Parquet scan prunes columns and receives the validity filters
as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("pickup_zone", T.LongType()),
        T.StructField("dropoff_zone", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("store_fwd_flag", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

DISPATCHES = T.StructType(
    [
        T.StructField("dispatch_id", T.LongType()),
        T.StructField("request_ts", T.TimestampNTZType()),
        T.StructField("base_code", T.StringType()),
        T.StructField("pickup_zone", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("wait_seconds", T.IntegerType()),
        T.StructField("notes", T.StringType()),
        T.StructField("logged_ts", T.TimestampNTZType()),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

ZONE_FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("bucket_ts", T.TimestampNTZType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("issued_ts", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "trips": TRIPS,
    "dispatches": DISPATCHES,
    "zones": ZONES,
    "zone_forecasts": ZONE_FORECASTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def project_schema(schema: T.StructType, columns) -> T.StructType:
    return T.StructType([schema[c] for c in columns])


def read_raw(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Scan one raw table with its declared types, reading only ``columns``."""
    schema = SCHEMAS[name]
    if columns is not None:
        schema = project_schema(schema, columns)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_raw(spark, data_dir, "trips", columns)


def read_dispatches(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_raw(spark, data_dir, "dispatches", columns)


def read_zones(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_raw(spark, data_dir, "zones", columns)


def read_zone_forecasts(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_raw(spark, data_dir, "zone_forecasts", columns)
