"""Structured Streaming over the trip and dispatch feeds.

The raw tables are read as file streams with declared schemas, in stored
order.  Each job keeps its progress in a checkpoint folder, so stopping and
restarting it neither loses nor repeats input.

Aggregating jobs keep running per-key aggregates in Spark's state store
(``outputMode("update")``), and ``foreachBatch`` stores each micro-batch's
changed keys as a version of its own.  The batch holds absolute totals, so a
batch replayed after a failure replaces its version with the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import floor_hour, plus_hours
from panelcast.operators.validation import EventRules
from panelcast.plans.common import materialize
from panelcast.sources import store
from panelcast.sources.panel_store import gather_versions, newest, read_versions, write_version
from panelcast.sources.tables import SCHEMAS, table_path


#: About how many bytes a micro-batch reads.
BATCH_BYTES_CONF = "panelcast.stream.batch.bytes"
BATCH_BYTES = 1 << 30


def read_feed(spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A raw table as a stream, with its declared schema.

    A micro-batch takes files up to ``panelcast.stream.batch.bytes`` (1 GB unless
    set), so a feed of many small files runs in few batches.

    A table stored as a folder of files is streamed from that folder.  A
    table stored as one file is streamed from its parent folder with a
    file-name filter, since a file stream always watches a folder.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES)))
    if store.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(path)
    return df.select(*columns) if columns else df


def store_totals(
    path: str, keys: Sequence[str] = ("bucket_date", "bucket_ts", "series_id"), after: Callable[[SparkSession, DataFrame, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores the new totals of the keys a batch changed.

    A batch costs what it changed and touches nothing that is stored.  ``keys`` name a total.  ``after``
    receives the changed rows and the batch's number, for tables kept in step with
    this one.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch if "bucket_date" in batch.columns else batch.withColumn("bucket_date", F.to_date("bucket_ts"))
        updates = updates if after is None else materialize(updates)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in updates.schema)
        gather_versions(batch.sparkSession, path, schema, keys, batch_id)
        write_version(updates, path, batch_id)
        if after is not None:
            after(batch.sparkSession, updates, batch_id)

    return apply


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop.

    Jobs keep the checkpoint inside their sink's folder (as ``_checkpoint``,
    which table readers skip), so progress and output always travel together.
    """
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hourly_count_stream(
    events: DataFrame, rules: EventRules, allowed_lateness_hours: int | None = None, arrival_col: str = "ingest_ts"
) -> DataFrame:
    """Running counts of valid events per (hour, key).

    With ``allowed_lateness_hours`` an event counts only when it arrived
    (``arrival_col``) before its hour's end plus that many hours.  The test is made
    per event, so it does not depend on how the feed is cut or ordered.  The period
    bounds the state to one count per key and hour.
    """
    valid = events.where(rules.is_valid()).withColumn("bucket_ts", floor_hour(F.col(rules.ts_col)))
    if allowed_lateness_hours is not None:
        valid = valid.where(F.col(arrival_col) < plus_hours(F.col("bucket_ts"), allowed_lateness_hours + 1))
    return valid.groupBy("bucket_ts", F.col(rules.key_col).alias("series_id")).agg(F.count(F.lit(1)).alias("demand"))


def maintain_counts(
    spark: SparkSession,
    data_dir: str,
    table: str,
    rules: EventRules,
    out: str,
    allowed_lateness_hours: int | None = None,
    after: Callable[[SparkSession, DataFrame, int], None] | None = None,
    checkpoint: str | None = None,
) -> str:
    """Stream the feed into a stored (hour, key) count table at ``out``/counts; return its path.

    ``checkpoint`` defaults to a folder inside the count table; jobs whose
    real output is a table kept in step by ``after`` put it inside that one.
    """
    cols = [rules.ts_col, rules.key_col] + (["ingest_ts"] if allowed_lateness_hours is not None else [])
    events = read_feed(spark, data_dir, table, cols)
    counts = hourly_count_stream(events, rules, allowed_lateness_hours)
    path = f"{out}/counts"
    writer = counts.writeStream.outputMode("update").foreachBatch(store_totals(path, after=after))
    run_to_end(writer, checkpoint or f"{path}/_checkpoint")
    return path


def read_counts(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """The stored counts of a count stream (empty before its first batch)."""
    schema = f"bucket_ts timestamp_ntz, series_id {key_type}, demand bigint, bucket_date date"
    return newest(read_versions(spark, path, schema), ["bucket_ts", "series_id"]).select("bucket_ts", "series_id", "demand")
