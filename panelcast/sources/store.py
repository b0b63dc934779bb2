"""Sinks and scans for the tables a job hands to the next one.

Plain sinks (Parquet, CSV, JSON) replace a folder with Spark's overwrite
mode.  ``publish`` adds what a plain overwrite cannot give: readers never see
a half-written table, and a rerun after a stop leaves exactly one visible
copy.  Each publish writes a fresh data folder; only after that write has
committed does it append one row to the table's commit log.  ``read_latest``
reads the log and opens the newest committed folder, so an aborted write
stays invisible.  Earlier versions are kept; nothing here deletes data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_LOG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("committed_ms", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_log"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a single file rather than a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isFile())


def content_signature(spark: SparkSession, path: str) -> dict:
    """Size, number and a digest of the names, sizes and times of all files in a file or folder.

    No file is opened, and the list stays on the executors.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    listed = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"), F.bit_xor(listed).alias("digest")).first()
    return row.asDict()


def commit_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All commit records of a published table, or None when there are none yet."""
    if not path_exists(spark, _log_path(path)):
        return None
    try:
        return spark.read.schema(COMMIT_LOG).json(_log_path(path))
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, path: str, before: int | None = None, tag: str | None = None):
    """The newest commit record (a Row), optionally below a version or with a tag."""
    log = commit_log(spark, path)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("version") < before)
    if tag is not None:
        log = log.where(F.col("tag") == tag)
    rows = log.orderBy(F.desc("version"), F.desc("committed_ms")).limit(1).collect()
    return rows[0] if rows else None


def publish(
    df: DataFrame,
    path: str,
    version: int | None = None,
    tag: str = "",
    partition_by: list[str] | None = None,
    note=None,
) -> str:
    """Write ``df`` as the next version of the table at ``path``; return its data folder.

    ``version`` pins the version number, which makes a replayed write (for
    example a re-run micro-batch) land on the same version instead of a new
    one.  ``note`` is stored in the commit record; a callable is called after
    the data write, so it can report figures observed during the write.
    """
    spark = df.sparkSession
    if version is None:
        last = latest_commit(spark, path)
        version = 0 if last is None else last["version"] + 1
    data_path = f"{path.rstrip('/')}/_data/v{version:012d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data_path)
    text = note() if callable(note) else note
    record = spark.createDataFrame(
        [(int(version), data_path, tag, time.time_ns() // 1_000_000, text)], COMMIT_LOG
    )
    record.coalesce(1).write.mode("append").json(_log_path(path))
    return data_path


def read_latest(spark: SparkSession, path: str, before: int | None = None, tag: str | None = None):
    """Open the newest committed version, or return None when nothing is committed."""
    last = latest_commit(spark, path, before=before, tag=tag)
    if last is None:
        return None
    return spark.read.parquet(last["data_path"])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder at ``path``; no index column is ever added."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV folder with one header-first file; for small report tables."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace a JSON Lines folder; nested structs are written as nested objects."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
