"""Session settings and the shared work folder.

Jobs that write snapshots, stage outputs or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must name shared storage (HDFS, S3, ABFS, ...) so every executor and
a restarted driver see the same files.  Only when the session does not name
one (a local test session) is a private temporary folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE re-plans joins and coalesces
#: shuffle partitions at runtime and splits skewed join partitions; the
#: remaining values keep broadcasts to a checked size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about 256 MB after coalescing; scans split at the same size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # Broadcast only sides Spark has measured below this size.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session (runtime settings only)."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change at runtime
            pass
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If
    neither is set, local mode creates a private temporary folder and registers
    it as the checkpoint folder; on a cluster that is an error, as executors
    could not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="docfold-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_root` for one run of job ``name``."""
    return f"{work_root(spark)}/docfold/{name}/run-{uuid.uuid4().hex[:12]}"
