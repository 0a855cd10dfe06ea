"""Documents maintained continuously while source rows stream in.

The by-key fold of :mod:`docfold.operators.nest` is one aggregation over
the union of all tables, so it runs unchanged as a streaming aggregation:
Spark keeps one state entry per key (the least header and embedded rows
and the children seen so far) in its checkpointed state store, and every
micro-batch emits the rebuilt documents of the keys it touched (update
mode).  There is no watermark: late rows are never dropped, because a row
of any age can still change its document.

Two sinks consume the changed documents:

* :func:`maintain_documents` appends them to a change log, one folder per
  micro-batch; the current documents are the latest version per key.
* :func:`maintain_target` merges them into the stored target after every
  micro-batch, rewriting only the parts of it that change.

A replayed micro-batch overwrites its own folder of changes and finds its
documents in the target already, so a restart from the checkpoint neither
loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators import nest
from docfold.sources.buckets import create_target, has_versions, load_into_target, read_target
from docfold.spec import DocumentSpec


def streaming_documents(streams: Mapping[str, DataFrame], spec: DocumentSpec) -> DataFrame:
    """By-key documents of streaming source tables, as a streaming aggregation."""
    union = nest.role_union(streams, spec, "key")
    folded = union.groupBy(*spec.source_keys).agg(*nest.fold_by_key_aggregates(union, spec))
    return nest.finish_by_key(folded, spec)


def _run(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, name: str):
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def maintain_documents(
    streams: Mapping[str, DataFrame],
    spec: DocumentSpec,
    folder: str,
    *,
    available_now: bool = True,
):
    """Start the query that appends changed documents to ``folder/changes``.

    Checkpoint in ``folder/checkpoint``.  Returns the running query; with
    ``available_now`` it stops once all available input is processed.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_version", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{folder}/changes/version={batch_id}"
        )

    return _run(streaming_documents(streams, spec), sink, f"{folder}/checkpoint", "update", available_now,
                "maintain_documents")


def current_documents(spark: SparkSession, folder: str, spec: DocumentSpec) -> DataFrame:
    """The latest version of every document in ``folder/changes``."""
    changes = spark.read.parquet(f"{folder}/changes")
    cols = [c for c in changes.columns if c not in ("_version", "version")]
    latest = changes.groupBy(*spec.doc_keys).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col("_version")).alias("_doc")
    )
    return latest.select(*[F.col(f"_doc.`{c}`").alias(c) for c in cols])


def maintain_target(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    spec: DocumentSpec,
    base_target: DataFrame,
    folder: str,
    *,
    available_now: bool = True,
):
    """Start the query that merges changed documents into the target after every micro-batch.

    The target is kept in buckets in ``folder/target``; the first start fills
    it with ``base_target``.  A micro-batch rewrites only buckets in which a
    document changes, and one that is replayed after a stop changes nothing.
    Checkpoint in ``folder/checkpoint``.
    """
    if not has_versions(spark, f"{folder}/target"):
        create_target(base_target, f"{folder}/target", spec.doc_keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_into_target(batch, f"{folder}/target", spec.doc_keys)

    return _run(streaming_documents(streams, spec), sink, f"{folder}/checkpoint", "update", available_now,
                "maintain_target")


def latest_target(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the target kept by :func:`maintain_target`."""
    return read_target(spark, f"{folder}/target")
