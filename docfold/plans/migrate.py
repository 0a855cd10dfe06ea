"""Migration jobs: read the source, build documents, load them into the target.

* :func:`migrate_by_value` - five tables, by-value documents, connector-style
  upsert (the least document wins per key).
* :func:`migrate_by_key` - six tables, by-key documents, a guarded load in
  batches with counts and audit records.
* :func:`extract_stage`, :func:`transform_stage`, :func:`load_stage` - the
  by-value migration as three steps linked by Parquet snapshots in a run
  folder; each can be rerun alone.
* :func:`full_refresh` - the daily full reload, run repeatedly.
* :func:`load_with_failure` / :func:`resume_load` - a load stopped by an
  invalid document, and its rerun.
* :func:`changed_documents` - documents of keys touched after a watermark.
* :func:`reload_changed` - a full reload that builds only documents whose
  source rows differ from those of the last one.

Every load writes the merged target to a new folder and returns it; the
previous snapshot is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.columns import drop_helper_columns
from docfold.functions.types import naive_timestamp
from docfold.operators import load as L
from docfold.operators import nest
from docfold.operators.digests import changed_keys, source_digests
from docfold.operators.parts import assembled_parts, exploded
from docfold.sources.buckets import BucketedLoad, has_versions, load_into_target
from docfold.sources.stage import read_snapshot, read_stage, write_snapshot, write_stage
from docfold.spec import POLICY_SPEC, DocumentSpec

DEFAULT_TS = dt.datetime(2026, 12, 31)


@dataclass
class LoadResult:
    """Where a load left its outputs."""

    target: str | None
    audit: str

    def read_target(self, spark: SparkSession, fallback: DataFrame | None = None) -> DataFrame:
        """The documents; the snapshot also tells each one's ``outcome`` in the load and its ``batch``."""
        return drop_helper_columns(read_snapshot(spark, self.target), ["outcome", "batch"]) if self.target else fallback


def guarded_load(
    spark: SparkSession,
    target: DataFrame,
    incoming: DataFrame,
    folder: str,
    *,
    keys: list[str],
    run_id: str,
    ts: dt.datetime = DEFAULT_TS,
    batch_size: int = L.BATCH_SIZE,
    audit: str | None = None,
    empty_probe: DataFrame | None = None,
) -> LoadResult:
    """Load ``incoming`` (one document per key) into ``target`` with the loader's guards.

    An empty input returns first: no uniqueness check, no snapshot, one
    INFO audit record.  ``empty_probe`` may be a cheaper DataFrame that is
    empty exactly when ``incoming`` is (for documents folded from tables,
    the parent rows), so the test does not compute the documents.
    Otherwise a repeated target key fails the load before anything is
    written; the documents are then written once, batched in key order,
    merged, written as a new snapshot, and one audit record per batch is
    appended.
    """
    audit = audit or f"{folder}/audit"
    if (empty_probe if empty_probe is not None else incoming).isEmpty():
        L.append_audit(L.single_audit_record(spark, run_id, ts, "INFO"), audit)
        return LoadResult(None, audit)
    L.check_unique_keys(target, keys)
    # Materialise the documents once: every later step reads the snapshot.
    write_snapshot(incoming, f"{folder}/incoming")
    incoming = read_snapshot(spark, f"{folder}/incoming")
    batched = L.assign_batches(incoming, keys, batch_size)
    merged = L.merge_with_outcome(target, batched, keys, carry=["batch"])
    write_snapshot(merged, f"{folder}/target")
    result = read_snapshot(spark, f"{folder}/target")
    L.append_audit(L.batch_audit_records(L.upsert_metrics(result), run_id, ts), audit)
    return LoadResult(f"{folder}/target", audit)


def migrate_by_key(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: DataFrame,
    folder: str,
    *,
    run_id: str = "run",
    ts: dt.datetime = DEFAULT_TS,
    spec: DocumentSpec = POLICY_SPEC,
    batch_size: int = L.BATCH_SIZE,
    audit: str | None = None,
) -> LoadResult:
    """Build one by-key document per policy key and load it with counts and audit.

    Documents come from the separate tables in one shuffle; the holder
    table cannot change a by-key document, so it is not read.
    """
    incoming = nest.fold_tables_by_key(tables, spec)
    return guarded_load(spark, target, incoming, folder, keys=spec.doc_keys, run_id=run_id, ts=ts,
                        batch_size=batch_size, audit=audit, empty_probe=tables[spec.parent])


def by_value_incoming(docs: DataFrame, spec: DocumentSpec = POLICY_SPEC) -> DataFrame:
    """By-value documents as a connector would store them: stored shape, least per key."""
    return L.least_document_per_key(nest.by_value_to_target(docs, spec), spec.doc_keys)


def migrate_by_value(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: DataFrame,
    folder: str,
    *,
    spec: DocumentSpec = POLICY_SPEC,
) -> tuple[DataFrame, DataFrame]:
    """Build by-value documents from the five tables and upsert them into the target.

    Returns (documents written, new target).  Documents are written once
    as a snapshot, so the upsert and the caller read the same rows.
    """
    write_snapshot(nest.fold_tables_by_value(tables, spec), f"{folder}/documents")
    docs = read_snapshot(spark, f"{folder}/documents")
    write_snapshot(L.upsert(target, by_value_incoming(docs, spec), spec.doc_keys), f"{folder}/target")
    return docs, read_snapshot(spark, f"{folder}/target")


def extract_stage(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str,
                  spec: DocumentSpec = POLICY_SPEC) -> DataFrame:
    """Stage 1: the five-table flat extract, as the newest version of ``folder/extract``."""
    write_stage(nest.flat_extract(tables, spec), f"{folder}/extract")
    return read_stage(spark, f"{folder}/extract")


def transform_stage(spark: SparkSession, folder: str, spec: DocumentSpec = POLICY_SPEC,
                    extract: DataFrame | None = None) -> DataFrame:
    """Stage 2: by-value documents from the extract snapshot, as the newest version of ``folder/transform``."""
    flat = extract if extract is not None else read_stage(spark, f"{folder}/extract")
    write_stage(nest.nest_by_value(flat, spec), f"{folder}/transform")
    return read_stage(spark, f"{folder}/transform")


def load_stage(spark: SparkSession, folder: str, target: DataFrame, spec: DocumentSpec = POLICY_SPEC,
               documents: DataFrame | None = None) -> DataFrame:
    """Stage 3: upsert the transform snapshot into the target, as a new version of ``folder/target``.

    A rerun adds the same snapshot again from the same inputs; readers of
    the stage see the newest.
    """
    docs = documents if documents is not None else read_stage(spark, f"{folder}/transform")
    write_stage(L.upsert(target, by_value_incoming(docs, spec), spec.doc_keys), f"{folder}/target")
    return read_stage(spark, f"{folder}/target")


def migrate_staged(spark: SparkSession, tables: Mapping[str, DataFrame], target: DataFrame, folder: str,
                   spec: DocumentSpec = POLICY_SPEC) -> DataFrame:
    """Extract, transform and load in sequence; returns the transform snapshot."""
    extract_stage(spark, tables, folder, spec)
    docs = transform_stage(spark, folder, spec)
    load_stage(spark, folder, target, spec)
    return docs


def full_refresh(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: DataFrame,
    folder: str,
    runs: int = 2,
    *,
    ts: dt.datetime = DEFAULT_TS,
    spec: DocumentSpec = POLICY_SPEC,
) -> DataFrame:
    """Run the by-key migration ``runs`` times, each on the previous run's target.

    Returns one row per run: documents inserted, documents really updated
    and the target's size afterwards.  With unchanged sources every run
    after the first inserts and updates nothing.
    """
    audit = f"{folder}/audit"
    rows = []
    current = target
    for r in range(1, runs + 1):
        res = migrate_by_key(spark, tables, current, f"{folder}/run{r}", run_id=f"run{r}", ts=ts,
                             spec=spec, audit=audit)
        current = res.read_target(spark, current)
        rows.append((r, current))
    log = read_snapshot(spark, audit)
    out = None
    for r, snap in rows:
        one = log.where(F.col("run_id") == f"run{r}").agg(
            F.lit(r).cast("int").alias("run"),
            F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce(F.sum("updated"), F.lit(0)).cast("bigint").alias("updated"),
        ).select("run", "inserted", "updated", snap.agg(F.count(F.lit(1))).scalar().alias("documents"))
        out = one if out is None else out.unionByName(one)
    return out


def valid_document(spec: DocumentSpec = POLICY_SPEC) -> SparkColumn:
    """A document can be stored only when every key field is present."""
    cond = F.lit(True)
    for k in spec.doc_keys:
        cond = cond & F.col(f"`{k}`").isNotNull()
    return cond


def load_with_failure(
    spark: SparkSession,
    target: DataFrame,
    incoming: DataFrame,
    folder: str,
    *,
    valid: SparkColumn,
    keys: list[str],
    run_id: str = "attempt1",
    ts: dt.datetime = DEFAULT_TS,
    error: str = "InvalidDocument",
    batch_size: int = L.BATCH_SIZE,
) -> tuple[DataFrame, LoadResult]:
    """A load that stops at the first batch holding an invalid document.

    Earlier batches apply in full, the failing batch applies its valid
    documents, later batches are never sent.  Writes the labelled
    documents, a quarantine of the invalid ones, the new target, one audit
    record per applied batch and one ERROR record.  Returns
    (labelled documents, load result).
    """
    L.check_unique_keys(target, keys)
    write_snapshot(incoming, f"{folder}/incoming")
    incoming = read_snapshot(spark, f"{folder}/incoming")
    labelled = L.split_failures(L.assign_batches(incoming, keys, batch_size), valid)
    write_snapshot(labelled, f"{folder}/labelled")
    labelled = read_snapshot(spark, f"{folder}/labelled")
    write_snapshot(labelled.where(~valid), f"{folder}/quarantine")
    applied = labelled.where(F.col("status") == L.APPLIED).drop("status")
    merged = L.merge_with_outcome(target, applied, keys, carry=["batch"])
    write_snapshot(merged, f"{folder}/target")
    result = read_snapshot(spark, f"{folder}/target")
    audit = f"{folder}/audit"
    L.append_audit(L.batch_audit_records(L.upsert_metrics(result), run_id, ts), audit)
    if not labelled.where(F.col("status") != L.APPLIED).isEmpty():
        L.append_audit(L.single_audit_record(spark, run_id, ts, "ERROR", error), audit)
    return labelled, LoadResult(f"{folder}/target", audit)


def touched_keys(tables: Mapping[str, DataFrame], since: dt.datetime, spec: DocumentSpec = POLICY_SPEC,
                 column: str = "updated_at") -> DataFrame:
    """Distinct keys (nulls equal) with any parent or child row changed after ``since``."""
    keys = spec.source_keys
    names = [spec.parent, *spec.child_tables]
    out = None
    for n in names:
        part = tables[n].where(F.col(column) > naive_timestamp(since)).select(*keys)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def changed_documents(tables: Mapping[str, DataFrame], since: dt.datetime, spec: DocumentSpec = POLICY_SPEC) -> DataFrame:
    """By-key documents rebuilt for keys touched after ``since``, from all their rows."""
    return documents_of_keys(tables, touched_keys(tables, since, spec), spec)


def documents_of_keys(tables: Mapping[str, DataFrame], wanted: DataFrame, spec: DocumentSpec = POLICY_SPEC) -> DataFrame:
    """By-key documents of the ``wanted`` keys (distinct, in source names).

    Each table is first reduced to these keys (a semi join on null-safe key
    equality), so the fold only sees the rows it needs.
    """
    same_key = F.lit(True)
    for k in spec.source_keys:
        same_key = same_key & F.col(f"t.`{k}`").eqNullSafe(F.col(f"k.`{k}`"))
    reduced = {n: tables[n].alias("t").join(wanted.alias("k"), same_key, "left_semi")
               for n in [spec.parent, *spec.child_tables]}
    return nest.fold_tables_by_key(reduced, spec)


def refresh_target(tables: Mapping[str, DataFrame], since: dt.datetime, folder: str,
                   spec: DocumentSpec = POLICY_SPEC) -> BucketedLoad:
    """Load the documents of keys changed after ``since`` into the bucketed target in ``folder``."""
    return load_into_target(changed_documents(tables, since, spec), folder, spec.doc_keys)


def merged_parts(tables: Mapping[str, DataFrame], target: DataFrame, limit: int,
                 spec: DocumentSpec = POLICY_SPEC) -> DataFrame:
    """The target after a by-key load, in parts of ``limit`` bytes of elements, with ``part`` after the key.

    Equals the merged documents cut into parts, but a document's arrays are
    never formed whole: the source's child rows go straight to their parts, and
    only documents without a source row bring their stored elements.
    """
    keys = spec.doc_keys
    loaded = tables[spec.parent].select(*[F.col(f"`{c.source}`").alias(c.flat) for c in spec.key]).distinct()
    arrays = [a.name for a in spec.arrays]
    heads = L.upsert(target.drop(*arrays), nest.fold_tables_by_key(tables, replace(spec, arrays=())), keys, loaded)
    kept = L.missing_from_source(target, loaded, keys)
    elements = {}
    for a in spec.arrays:
        new = nest.elements_by_key(tables[a.table], spec, a).join(loaded, keys, "left_semi")  # their keys have no nulls
        elements[a.name] = new.unionByName(exploded(kept, keys, a.name))
    found = assembled_parts(heads, elements, keys, limit)
    return found.select(*keys, "part", *[c for c in target.columns if c not in keys])


@dataclass(frozen=True)
class Reload:
    """What a reload did: keys in the source, documents built again, and how many of them changed the target."""

    keys: int
    folded: int
    inserted: int
    updated: int


def reload_changed(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str,
                   spec: DocumentSpec = POLICY_SPEC) -> Reload:
    """Load all of today's source into the bucketed target in ``folder``, building only documents that can differ.

    The target keeps the digest of every key's source rows as of the last
    reload.  Keys with the same digest today are skipped before anything is
    folded; the first reload folds every document.  Changed, added and removed
    child rows are noticed, also where no time of change tells of them.

    Digests are taken before the rows are read and stored after the target is
    written: a reload that stops, or a source that changes meanwhile, leads to
    documents being built once more, never to a missed one.  Documents that
    others change in the target are not set back until their source changes.
    """
    run, stored = f"{folder}/reloads/{uuid.uuid4().hex}", f"{folder}/digests"
    write_snapshot(source_digests(tables, spec), f"{run}/digests")
    now = read_snapshot(spark, f"{run}/digests")
    known = read_stage(spark, stored) if has_versions(spark, stored) else None
    keys = folded = now.count()
    if known is None or known.columns != now.columns:  # nothing is known, or only digests of another form
        known, documents = None, nest.fold_tables_by_key(tables, spec)
    else:
        write_snapshot(changed_keys(now, known, spec), f"{run}/keys")
        wanted = read_snapshot(spark, f"{run}/keys")
        folded, documents = wanted.count(), documents_of_keys(tables, wanted, spec)
    done = load_into_target(documents, folder, spec.doc_keys) if folded else None
    if folded or known is None or known.count() != keys:  # else the stored digests are today's
        write_stage(now, stored)
    return Reload(keys, folded, done.inserted if done else 0, done.updated if done else 0)
