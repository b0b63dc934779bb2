"""Numbers for text keys, kept in a table of their own.

A model needs numbers where a table has text keys.  Keys are numbered in
alphabetical order by a distributed sort: each task numbers its own range, and the
ranges' sizes say where each starts.  Neither the driver nor one task sees all keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir

KEY_SCHEMA = "series_id string, series_id_code double"


def number_keys(rows: DataFrame, key: str = "series_id") -> DataFrame:
    """(key, key_code): the distinct keys, numbered from 0 in alphabetical order."""
    ensure_checkpoint_dir(rows.sparkSession)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")
    placed = rows.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).select(key, F.spark_partition_id().alias("range"), place).checkpoint()
    sizes = placed.groupBy("range").agg(F.count("*").alias("size"))  # a row for each task of the sort
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "range").select(key, (F.col("start") + F.col("place")).cast("double").alias(f"{key}_code"))


def with_key_numbers(rows: DataFrame, keys: DataFrame, key: str = "series_id") -> DataFrame:
    """The rows with their key's number; -1 for keys that have none."""
    return rows.join(keys, key, "left").na.fill(-1.0, [f"{key}_code"])
