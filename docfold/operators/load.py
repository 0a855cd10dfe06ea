"""Keyed load of documents into a stored target, as table operations.

A load merges incoming documents into the target by key: new keys are
inserted, a matched document has every incoming field replaced whole
(nulls and arrays included, never merged), target-only fields such as
``remarks`` are kept, and target documents absent from the input stay.
Nothing is deleted.  Keys compare null-safe.  Untouched target documents
pass through an anti join with the incoming keys (broadcast when the
input is small, so a large target is not shuffled); touched ones are
joined with the incoming documents, which also classifies every key
(inserted, updated, unchanged, kept) for the per-batch counts.

Documents are cut into write batches of a fixed size in key order.  The
0-based position needs a global order, which a plain ``row_number`` would
compute in one task; instead Spark sorts the keys into range partitions, and
the partitions' sizes turn a row's place in its partition into its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from docfold.functions.ordering import least_row_per_key
from docfold.functions.types import naive_timestamp
from docfold.session import new_run_folder

#: Documents per write batch.
BATCH_SIZE = 10_000
APPLIED, REJECTED, NOT_ATTEMPTED = "applied", "rejected", "not_attempted"
INSERTED, UPDATED, UNCHANGED, KEPT = "inserted", "updated", "unchanged", "kept"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("level", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("error", T.StringType()),
])


class DuplicateKeyError(RuntimeError):
    """The target holds a key more than once, so a keyed load must not start."""


def _q(name: str) -> SparkColumn:
    return F.col(f"`{name}`")


def _null_safe_on(left: str, right: str, keys: Sequence[str]) -> SparkColumn:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.`{k}`").eqNullSafe(F.col(f"{right}.`{k}`"))
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows (nulls equal, strings exact), with the row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def first_duplicate_key(df: DataFrame, keys: Sequence[str]) -> dict | None:
    """One repeated key of ``df`` (reading only the key columns), or None."""
    dup = duplicate_keys(df.select(*keys), keys).limit(1).collect()
    return dup[0].asDict() if dup else None


def check_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key repeats; reads only the key columns."""
    dup = first_duplicate_key(df, keys)
    if dup:
        raise DuplicateKeyError(f"target repeats key {dup}")


def least_document_per_key(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of documents sharing a key (nulls equal), the least by its other columns in order."""
    return least_row_per_key(docs, keys)


def assign_batches(docs: DataFrame, keys: Sequence[str], batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch``: documents in key order (ascending, nulls first) cut into batches.

    The document at 0-based position p gets ``floor(p / batch_size) + 1``.
    Keys are expected to be unique.  The result does not depend on
    partitioning.  If ``docs`` has more than its key columns, the keys are
    numbered alone and the numbers are joined to the documents.
    """
    keys = list(keys)
    spark = docs.sparkSession
    folder = new_run_folder(spark, "batches")
    ordered = docs.select(*keys).repartitionByRange(*[_q(k).asc_nulls_first() for k in keys])
    # The id is the partition's number, shifted by 33 bits, plus the row's place in the partition.
    placed = ordered.sortWithinPartitions(*[_q(k).asc_nulls_first() for k in keys]).withColumn(
        "_at", F.monotonically_increasing_id()
    )
    placed.write.parquet(folder)  # range bounds are drawn anew in every run: all steps must see the same ones
    numbers = spark.read.parquet(folder)
    part = F.shiftright("_at", 33)
    sizes = numbers.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # one row per partition
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    offsets = F.broadcast(sizes.select("_part", before.alias("_before")))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    batch = (F.floor(position / batch_size) + 1).cast("bigint").alias("batch")
    numbers = numbers.join(offsets, part == F.col("_part")).select(*keys, batch)
    if len(docs.columns) == len(keys):
        return numbers.select(*docs.columns, "batch")
    joined = docs.alias("d").join(numbers.alias("n"), _null_safe_on("d", "n", keys))
    return joined.select("d.*", "n.batch")


def merge_with_outcome(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    incoming_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge incoming documents into the target, with each key's outcome.

    Returns the target's columns (plus incoming-only columns), the merged
    values, an ``outcome`` column and the ``carry`` columns of the incoming
    side (for example the batch number).  Incoming keys must be unique.
    ``outcome`` is ``inserted`` (incoming only), ``kept`` (target only),
    ``updated`` (both, some incoming field differs, nulls equal, arrays in
    order) or ``unchanged``.

    Target documents whose key is not incoming pass through an anti join
    with the incoming keys; when the input is small the keys are broadcast
    and the target is streamed without a shuffle.  Only the touched target
    documents are joined with the incoming ones.  ``incoming_keys`` may
    give the incoming keys more cheaply than projecting ``incoming`` (for
    documents folded from tables, the parent's distinct keys).
    """
    keys = list(keys)
    carry = list(carry)
    fields = [c for c in incoming.columns if c not in carry]
    extra = [c for c in fields if c not in target.columns]
    incoming_keys = (incoming_keys if incoming_keys is not None else incoming).select(*keys).alias("k")
    untouched = target.alias("t").join(incoming_keys, _null_safe_on("t", "k", keys), "left_anti")
    touched = target.alias("t").join(incoming_keys, _null_safe_on("t", "k", keys), "left_semi")
    t = touched.withColumn("_in_target", F.lit(True)).alias("t")
    i = incoming.alias("i")
    joined = i.join(t, _null_safe_on("i", "t", keys), "left")
    has_t = F.col("t._in_target").isNotNull()
    value_fields = [c for c in fields if c not in keys and c in target.columns]
    same = F.struct(*[F.col(f"i.`{c}`") for c in value_fields]).eqNullSafe(
        F.struct(*[F.col(f"t.`{c}`").alias(c) for c in value_fields])
    ) if value_fields else F.lit(True)
    outcome = F.when(~has_t, F.lit(INSERTED)).when(same, F.lit(UNCHANGED)).otherwise(F.lit(UPDATED))
    merged = joined.select(
        *[(F.col(f"i.`{c}`") if c in fields else F.col(f"t.`{c}`")).alias(c) for c in target.columns],
        *[F.col(f"i.`{c}`").alias(c) for c in extra],
        outcome.alias("outcome"),
        *[F.col(f"i.`{c}`").alias(c) for c in carry],
    )
    carry_types = {f.name: f.dataType for f in incoming.schema.fields}
    kept = untouched.select(
        *[F.col(f"`{c}`") for c in target.columns],
        *[F.lit(None).cast(carry_types[c]).alias(c) for c in extra],
        F.lit(KEPT).alias("outcome"),
        *[F.lit(None).cast(carry_types[c]).alias(c) for c in carry],
    )
    return merged.unionByName(kept)


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
           incoming_keys: DataFrame | None = None) -> DataFrame:
    """The target after merging ``incoming`` (one document per key) into it."""
    merged = merge_with_outcome(target, incoming, keys, incoming_keys=incoming_keys)
    return merged.drop("outcome")


def changed_fields(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per incoming field, the matched documents whose incoming value differs from the stored one.

    Keys match with nulls equal; values compare with nulls equal and
    arrays element by element.  One row per field, in incoming column
    order, zero counts included.
    """
    keys = list(keys)
    fields = [c for c in incoming.columns if c not in keys and c in target.columns]
    joined = target.alias("t").join(incoming.alias("i"), _null_safe_on("t", "i", keys), "inner")
    counts = joined.agg(*[
        F.count_if(~F.col(f"i.`{c}`").eqNullSafe(F.col(f"t.`{c}`"))).cast("bigint").alias(f"c{n}")
        for n, c in enumerate(fields)
    ])
    pairs = ", ".join(f"'{c}', c{n}" for n, c in enumerate(fields))
    return counts.select(F.expr(f"stack({len(fields)}, {pairs}) AS (field, changed)"))


def missing_from_source(target: DataFrame, source_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored documents whose key (nulls equal) no longer appears among ``source_keys``.

    A keyed load never deletes, so such documents stay in the target until
    someone removes them.
    """
    keys = list(keys)
    return target.alias("t").join(source_keys.alias("s"), _null_safe_on("t", "s", keys), "left_anti")


def upsert_metrics(merged: DataFrame) -> DataFrame:
    """Per batch, documents inserted as new keys and matched documents that changed.

    ``merged`` is :func:`merge_with_outcome` output carrying ``batch``.
    Every batch of the input appears, with zero counts where nothing
    happened.
    """
    return (
        merged.where(F.col("batch").isNotNull())
        .groupBy("batch")
        .agg(
            F.count_if(F.col("outcome") == INSERTED).cast("bigint").alias("inserted"),
            F.count_if(F.col("outcome") == UPDATED).cast("bigint").alias("updated"),
        )
    )


def split_failures(docs: DataFrame, valid: SparkColumn) -> DataFrame:
    """Label each batched document applied, rejected or not attempted.

    F is the lowest batch holding an invalid document.  Documents of
    earlier batches and valid documents of F are applied (an unordered
    bulk write keeps going past a bad document); invalid documents of F are
    rejected; everything after F is never sent.  With no invalid document,
    all are applied.
    """
    first_bad = docs.where(~valid).agg(F.min("batch")).scalar()
    status = (
        F.when(first_bad.isNull() | (F.col("batch") < first_bad), F.lit(APPLIED))
        .when((F.col("batch") == first_bad) & valid, F.lit(APPLIED))
        .when(F.col("batch") == first_bad, F.lit(REJECTED))
        .otherwise(F.lit(NOT_ATTEMPTED))
    )
    return docs.withColumn("status", status)


def batch_audit_records(metrics: DataFrame, run_id: str, ts) -> DataFrame:
    """One INFO audit record per batch with its counts."""
    return metrics.select(
        F.lit(run_id).alias("run_id"),
        naive_timestamp(ts).alias("ts"),
        F.lit("INFO").alias("level"),
        F.col("batch").cast("bigint").alias("batch"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("updated").cast("bigint").alias("updated"),
        F.lit(None).cast("string").alias("error"),
    )


def single_audit_record(spark, run_id: str, ts, level: str, error: str | None = None) -> DataFrame:
    """An audit record without a batch: an empty load (INFO) or a failure (ERROR)."""
    return spark.createDataFrame([(run_id, ts, level, None, None, None, error)], AUDIT_SCHEMA)


def append_audit(records: DataFrame, path: str) -> None:
    """Append audit records to the audit table at ``path``; earlier records stay."""
    records.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields]).write.mode("append").parquet(path)
