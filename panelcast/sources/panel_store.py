"""Stored tables that are updated by adding versions.

Every update writes its rows under a version number of its own, and readers take
the newest row of each key.  Nothing that is stored is touched, so a job that
stops midway leaves the table as it was, and when it runs again its version
replaces whatever it had written.

From time to time the newest rows of all earlier versions are gathered in one folder.
Readers start from the latest of these, so a table costs as much to read after a
thousand updates as after ten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import ntz
from panelcast.operators.panel import PANEL_COLUMNS, list_series, series_hour_grid
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources.store import path_exists

STORED_COLUMNS = ["bucket_date", *PANEL_COLUMNS, "changed"]
CELL = ["bucket_date", "bucket_ts", "series_id"]


def write_version(df: DataFrame, path: str, version: int, day_col: str = "bucket_date") -> None:
    """Store rows as one version, with a folder for each day; a rerun replaces that version only."""
    df.write.mode("overwrite").partitionBy(day_col).parquet(f"{path}/version={version}")


def numbered_folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """{number: path} of the folders called ``name=number``."""
    listed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(listed)] if fs.exists(listed) else []
    return {int(n.split("=")[1]): f"{path}/{n}" for n in names if n.startswith(f"{name}=")}


def read_versions(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored rows with their ``version``, or those of versions below ``before``.

    Of versions that have been gathered, only the newest row of each key is left.
    """
    gathered = {n: p for n, p in numbered_folders(spark, f"{path}/_gathered", "below").items() if before is None or n <= before}
    gathered = {n: p for n, p in gathered.items() if path_exists(spark, f"{p}/_SUCCESS")}
    first = max(gathered, default=0)
    later = [p for n, p in numbered_folders(spark, path, "version").items() if n >= first and (before is None or n < before)]
    rows = spark.createDataFrame([], f"{schema}, version int")
    if later:
        rows = spark.read.schema(f"{schema}, version int").option("basePath", path).parquet(*later)
    if gathered:
        rows = rows.unionByName(spark.read.schema(schema).parquet(gathered[first]).withColumn("version", F.lit(first - 1)))
    return rows


def gather_versions(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], version: int, every: int = 50, day_col: str = "bucket_date"
) -> None:
    """Every so many versions, store the newest row of each key of all versions below ``version`` in one folder."""
    if version > 0 and version % every == 0:
        rows = newest(read_versions(spark, path, schema, before=version), keys)
        rows.write.mode("overwrite").partitionBy(day_col).parquet(f"{path}/_gathered/below={version}")


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest version for each key."""
    values = [c for c in rows.columns if c not in {*keys, "version"}]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("newest")).select(*keys, "newest.*")


def schema_for(key_type: str = "bigint") -> str:
    return f"bucket_ts timestamp_ntz, series_id {key_type}, demand bigint, changed boolean, bucket_date date"


def read_panel(spark: SparkSession, path: str, key_type: str = "bigint", before: int | None = None) -> DataFrame:
    """The stored panel (empty when nothing has been written yet)."""
    return newest(read_versions(spark, path, schema_for(key_type), before), CELL).select(*STORED_COLUMNS)


def merge_cells(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    start,
    end,
    additive: bool,
    version: int,
    key_type: str = "bigint",
) -> None:
    """Merge (bucket_ts, series_id, demand) cell updates into the stored panel as ``version``.

    ``additive`` adds the update to the stored demand (counts of late events);
    otherwise the update replaces it (new running totals).  Only updated cells are
    written, and for a key new to the panel every hour of the period, zero where it
    has no update.  Cells whose demand changes and all cells of new keys get
    ``changed = true``.  Updates must lie inside the period.
    """
    ensure_checkpoint_dir(spark)
    gather_versions(spark, path, schema_for(key_type), CELL, version)
    updates = updates.select("series_id", "bucket_ts", F.col("demand").alias("update")).checkpoint()
    days = [r[0] for r in updates.select(F.to_date("bucket_ts")).distinct().collect()]
    stored = read_panel(spark, path, key_type, before=version)
    old_keys = list_series(stored.where((F.col("bucket_date") == F.to_date(ntz(start))) & (F.col("bucket_ts") == ntz(start))))
    new_keys = list_series(updates).join(old_keys, "series_id", "left_anti")
    old = stored.where(F.col("bucket_date").isin(days)).join(updates, ["series_id", "bucket_ts"])
    new = series_hour_grid(new_keys, start, end).join(updates, ["series_id", "bucket_ts"], "left")
    new = new.withColumns({"demand": F.lit(0).cast("long"), "changed": F.lit(True), "bucket_date": F.to_date("bucket_ts")})
    before = F.col("demand") if additive else F.lit(0)
    demand = F.when(F.col("update").isNull(), F.col("demand")).otherwise(before + F.col("update")).cast("long")
    changed = F.col("changed") | (demand != F.col("demand"))
    merged = old.unionByName(new).select("bucket_date", "bucket_ts", "series_id", demand.alias("demand"), changed.alias("changed"))
    write_version(merged, path, version)
