"""Where jobs keep stored tables and checkpoints.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the running session.  Only a local session without one (as
in tests) gets a fresh folder made and registered; a cluster session
without one is an error, since a machine-local folder would not survive
the loss of that machine.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from panelcast import __version__


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and lineage cuts."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "stored tables and checkpoints must not live on one machine's disk"
        )
    local = tempfile.mkdtemp(prefix="panelcast-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and MLlib checkpointing have a folder."""
    return shared_dir(spark)


OUTPUT_DIR_CONF = "panelcast.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root of the jobs' stored tables: ``panelcast.output.dir`` if set, else the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        shared_dir(spark)
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/panelcast"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Output folder of one job.

    Jobs over different inputs never share one, and neither do library
    versions: stored layouts and stream checkpoints written by an older
    version are never mixed with a newer one's.
    """
    base = f"{output_root(spark)}/{job}"
    if source is None:
        return base
    digest = hashlib.sha1(f"{source.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]
    return f"{base}/{digest}"
