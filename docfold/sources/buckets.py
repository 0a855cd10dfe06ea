"""A keyed target in buckets: a load rewrites only the buckets it changes.

A document's key hashes to one of a fixed number of buckets.  A load writes
the buckets in which a document is new or differs to a folder of its own, and
then a version of the index, one row per bucket, that says where each bucket's
documents now are.  The other buckets' files stay as they are.

``<target>/data/<load>/bucket=<b>/``  documents of one bucket, as one load left them
``<target>/version=<n>/``             where every bucket is, after load n

A load counts once its version is finished, so readers never see half of one,
and a stopped load can simply be run again.  Of two loads at the same time one
fails, as both would write the same version.  Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators import load as L
from docfold.sources.stage import VERSION, entries, newest_version, read_snapshot, write_snapshot

BUCKETS = 64


@dataclass(frozen=True)
class BucketedLoad:
    """What one load did."""

    version: int
    inserted: int
    updated: int
    #: Buckets written again.
    rewritten: tuple[int, ...]


def _index(spark: SparkSession, folder: str, version: int | None) -> tuple[int, dict[int, str | None]]:
    """(version, folder of each bucket; None for a bucket without documents)."""
    path = newest_version(spark, folder) if version is None else f"{folder}/{VERSION}={version}"
    rows = spark.read.parquet(path).collect()  # one row per bucket
    return int(path.rsplit("=", 1)[1]), {r["bucket"]: r["path"] for r in rows}


def _write_buckets(docs: DataFrame, folder: str, keys: Sequence[str], buckets: int) -> dict[int, str]:
    """Write ``docs`` bucket by bucket; returns where each bucket with documents is."""
    data = f"{folder}/data/{uuid.uuid4().hex}"
    own = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    # One file per bucket where it is small, several where it is large.
    docs.withColumn("bucket", own).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(data)
    return {int(n.split("=")[1]): f"{data}/{n}" for n in entries(docs.sparkSession, data) if n.startswith("bucket=")}


def _write_index(spark: SparkSession, folder: str, version: int, index: dict[int, str | None]) -> None:
    rows = spark.createDataFrame(sorted(index.items()), "bucket int, path string")
    write_snapshot(rows.coalesce(1), f"{folder}/{VERSION}={version}")


def create_target(docs: DataFrame, folder: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Store ``docs`` (one per key) as version 0 of a new target in ``folder``."""
    L.check_unique_keys(docs, keys)
    spark = docs.sparkSession
    docs.limit(0).write.mode("overwrite").parquet(f"{folder}/schema")  # a stopped first attempt may have left one
    found = _write_buckets(docs, folder, keys, buckets)
    _write_index(spark, folder, 0, {b: found.get(b) for b in range(buckets)})


def has_versions(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds a target with at least one finished version."""
    try:
        return bool(newest_version(spark, folder))
    except FileNotFoundError:
        return False


def read_target(
    spark: SparkSession, folder: str, version: int | None = None, buckets: Iterable[int] | None = None
) -> DataFrame:
    """The target's documents, by default those of the newest version and of all buckets."""
    schema = read_snapshot(spark, f"{folder}/schema").schema
    _, index = _index(spark, folder, version)
    paths = [index[b] for b in (index if buckets is None else buckets) if index[b]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def load_into_target(incoming: DataFrame, folder: str, keys: Sequence[str]) -> BucketedLoad:
    """Merge ``incoming`` (one document per key) into the target and write the changed buckets again.

    Only buckets with incoming keys are read.  A load that changes nothing
    writes no bucket and no version.
    """
    spark = incoming.sparkSession
    version, index = _index(spark, folder, None)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(len(index))).cast("int")
    run = f"{folder}/changes/{uuid.uuid4().hex}"
    write_snapshot(incoming, f"{run}/incoming")  # folded once, read several times
    incoming = read_snapshot(spark, f"{run}/incoming")
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]  # at most one row per bucket
    outcome = L.merge_with_outcome(read_target(spark, folder, buckets=touched), incoming, keys)
    write_snapshot(outcome, f"{run}/merged")  # merged once: counted first, then stored where a bucket changed
    merged = read_snapshot(spark, f"{run}/merged")
    changed = merged.where(F.col("outcome").isin(L.INSERTED, L.UPDATED))
    counts = changed.groupBy(bucket.alias("bucket"), "outcome").count().collect()  # at most two rows per bucket
    if not counts:
        return BucketedLoad(version, 0, 0, ())
    total = {o: sum(r["count"] for r in counts if r["outcome"] == o) for o in (L.INSERTED, L.UPDATED)}
    rewritten = sorted({r["bucket"] for r in counts})
    found = _write_buckets(merged.where(bucket.isin(rewritten)).drop("outcome"), folder, keys, len(index))
    _write_index(spark, folder, version + 1, index | found)
    return BucketedLoad(version + 1, total[L.INSERTED], total[L.UPDATED], tuple(rewritten))
