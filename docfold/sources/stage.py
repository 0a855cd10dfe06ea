"""Parquet stage snapshots.

A staged job links its steps through Parquet folders, so each step can be
rerun alone from the previous step's output.  A stage folder holds one
snapshot as ``<folder>/version=<n>``, ``n`` growing with time.  Writing a
stage adds the new version first; readers take the newest finished one, with
or without rows.  Then the versions that this process wrote before are
removed.  Versions of other runs are left alone.

Outputs that are written once (a load's merged target, intermediate
results inside a run folder) are plain snapshots: written to a folder that
must not exist yet and read back as they are.  A keyed target is never
overwritten in place; every load writes a new snapshot folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


#: Versions written by this process, by stage folder.
_written: dict[str, list[str]] = {}


def _files(spark: SparkSession, path: str):
    """(file system, path) of a folder on any storage Spark can reach."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def write_stage(df: DataFrame, folder: str) -> str:
    """Replace the stage ``folder``'s snapshot by ``df``; returns the new version's folder."""
    folder = folder.rstrip("/")
    path = f"{folder}/{VERSION}={time.time_ns() // 1000}"
    df.write.mode("errorifexists").parquet(path)
    for old in _written.pop(folder, []):
        files, place = _files(df.sparkSession, old)
        files.delete(place, True)
    _written[folder] = [path]
    return path


def entries(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder``; none if there is no such folder."""
    files, place = _files(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []


def newest_version(spark: SparkSession, folder: str) -> str:
    """The newest finished ``version=<n>`` folder in ``folder``, found by name."""
    files, _ = _files(spark, folder)
    numbers = sorted((int(n.split("=")[1]) for n in entries(spark, folder) if n.startswith(f"{VERSION}=")), reverse=True)
    for number in numbers:
        path = f"{folder.rstrip('/')}/{VERSION}={number}"
        if files.exists(_files(spark, f"{path}/_SUCCESS")[1]):
            return path
    raise FileNotFoundError(f"no snapshot in {folder}")


def read_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of a stage, with its stored (possibly nested) schema."""
    return spark.read.parquet(newest_version(spark, folder))


def write_snapshot(df: DataFrame, folder: str) -> str:
    """Write a snapshot to a folder that must not exist yet; returns the folder."""
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot written by :func:`write_snapshot`."""
    return spark.read.parquet(folder)
