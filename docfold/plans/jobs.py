"""Ready-to-run jobs over a folder of source tables.

Each job takes a session and the folder holding the collection's tables
(``policy``, ``holder``, ``nominee``, ``rider``, ``annuity``, ``bank``, the
landed ``policy_extract``, the stored ``policy_master`` and the loader's
``load_log``, one Parquet file or folder each) and returns a DataFrame.
Jobs that write snapshots, audits or checkpoints put them in a fresh run
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions import types as conv
from docfold.functions.masking import masked
from docfold.functions.ordering import ordered_columns
from docfold.operators import approx, controls, holders, logs, nest, quality, versions
from docfold.operators import load as L
from docfold.operators.restore import restored_tables
from docfold.plans import migrate as M
from docfold.session import new_run_folder
from docfold.sources.buckets import create_target, read_target
from docfold.sources.documents import export_json_lines, write_documents_to_snapshot
from docfold.sources.stage import read_snapshot, read_stage, write_snapshot, write_stage
from docfold.sources.tables import EXTRACT_TABLE, LOG_TABLE, SOURCE_TABLES, TARGET_TABLE, read_table, read_tables
from docfold.spec import POLICY_SPEC as SPEC

FIVE = ("policy", "nominee", "rider", "annuity", "bank")
CHILDREN = ("holder", "nominee", "rider", "annuity", "bank")
DEFAULT_WATERMARK = dt.datetime(2026, 6, 1)
AUDIT_TS = dt.datetime(2026, 12, 31)
LOAD_TIME = dt.datetime(2026, 12, 31)
AMOUNTS = {"policy": "sum_assured", "rider": "rider_sum_assured", "annuity": "annuity_amount"}


def _tables(spark: SparkSession, folder: str, names=FIVE) -> dict[str, DataFrame]:
    return read_tables(spark, folder, names)


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGET_TABLE)


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACT_TABLE)


# ---------------------------------------------------------------- migrations


def migrate_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """By-value documents of the five tables, upserted into the stored target; returns the documents."""
    docs, _ = M.migrate_by_value(spark, _tables(spark, folder), _target(spark, folder),
                                 new_run_folder(spark, "migrate_by_value"))
    return docs


def migrate_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """By-key documents loaded in batches with counts and audit; returns the new target."""
    target = _target(spark, folder)
    res = M.migrate_by_key(spark, _tables(spark, folder), target, new_run_folder(spark, "migrate_by_key"),
                           run_id="migrate_by_key", ts=AUDIT_TS)
    return res.read_target(spark, target)


def migrate_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, transform and load through snapshots; returns the transform snapshot."""
    return M.migrate_staged(spark, _tables(spark, folder), _target(spark, folder),
                            new_run_folder(spark, "migrate_staged"))


def stage_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The five-table flat extract, written as a snapshot and read back."""
    return M.extract_stage(spark, _tables(spark, folder), new_run_folder(spark, "stage_extract"))


def stage_transform(spark: SparkSession, folder: str) -> DataFrame:
    """By-value documents of the landed extract, written as a nested snapshot and read back."""
    return M.transform_stage(spark, new_run_folder(spark, "stage_transform"), extract=_extract(spark, folder))


def stage_load(spark: SparkSession, folder: str) -> DataFrame:
    """The landed extract's by-value documents upserted into the stored target."""
    run = new_run_folder(spark, "stage_load")
    docs = M.transform_stage(spark, run, extract=_extract(spark, folder))
    return M.load_stage(spark, run, _target(spark, folder), documents=docs)


def full_refresh_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The by-key migration run twice on unchanged sources: per-run counts."""
    return M.full_refresh(spark, _tables(spark, folder), _target(spark, folder),
                          new_run_folder(spark, "full_refresh_rerun"), runs=2, ts=AUDIT_TS)


def resume_after_failed_load(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped by documents without a branch code, then rerun with the valid documents."""
    run = new_run_folder(spark, "resume_after_failed_load")
    keys = SPEC.doc_keys
    incoming = nest.fold_tables_by_key(_tables(spark, folder), SPEC)
    valid = M.valid_document(SPEC)
    labelled, first = M.load_with_failure(spark, _target(spark, folder), incoming, f"{run}/attempt1",
                                          valid=valid, keys=keys, ts=AUDIT_TS)
    # The rerun loads the valid documents attempt 1 already wrote, without folding the tables again.
    valid_docs = labelled.where(valid).drop("batch", "status")
    second = M.guarded_load(spark, first.read_target(spark), valid_docs, f"{run}/attempt2",
                            keys=keys, run_id="attempt2", ts=AUDIT_TS, audit=first.audit)
    return second.read_target(spark, first.read_target(spark))


def incremental_refresh_since(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """By-key documents of keys with any row changed after ``since``."""
    return M.changed_documents(_tables(spark, folder), since, SPEC)


def refresh_changed_buckets(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """The target after the documents of keys changed after ``since`` were loaded; other buckets' files stay."""
    target = f"{new_run_folder(spark, 'refresh_changed_buckets')}/target"
    create_target(_target(spark, folder), target, SPEC.doc_keys)
    M.refresh_target(_tables(spark, folder), since, target)
    return read_target(spark, target)


def reload_by_digest(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """The whole source loaded ``runs`` times: per run, the source's keys, documents built, inserted and updated.

    Every run after the first finds all keys' source rows unchanged and builds no document.
    """
    target = f"{new_run_folder(spark, 'reload_by_digest')}/target"
    create_target(_target(spark, folder), target, SPEC.doc_keys)
    done = [M.reload_changed(spark, _tables(spark, folder), target) for _ in range(runs)]
    rows = [(run, d.keys, d.folded, d.inserted, d.updated) for run, d in enumerate(done, 1)]
    return spark.createDataFrame(rows, "run int, keys long, folded long, inserted long, updated long")


def migrate_holders(spark: SparkSession, folder: str) -> DataFrame:
    """One document per policy holder; rows that do not say who the holder is go to a quarantine."""
    run = new_run_folder(spark, "migrate_holders")
    matched = holders.matched_holders(read_table(spark, folder, "holder"), read_table(spark, folder, "policy"))
    unknown = matched.where(~holders.is_identified())
    write_snapshot(unknown.drop("name", "policy_type", "sum_assured"), f"{run}/quarantine")
    write_snapshot(holders.holder_documents(matched), f"{run}/holders")
    return read_snapshot(spark, f"{run}/holders")


def masked_document_copy(spark: SparkSession, folder: str, secret: str = "s1") -> DataFrame:
    """The stored documents with names and account numbers as pseudonyms, written to a folder of their own."""
    personal = {"nomineeDetails": ["nomineeName"], "neftDetails": ["accountNumber", "accountHolderName"]}
    copy = f"{new_run_folder(spark, 'masked_document_copy')}/documents"
    write_snapshot(masked(_target(spark, folder), personal, secret, blank=["remarks"]), copy)
    return read_snapshot(spark, copy)


def load_documents_in_parts(spark: SparkSession, folder: str, limit: int = 10_000) -> DataFrame:
    """The target after today's load, with documents over ``limit`` bytes of elements cut into parts.

    The parts form a new snapshot, so none of an earlier load is left.
    """
    run = new_run_folder(spark, "load_documents_in_parts")
    write_snapshot(M.merged_parts(_tables(spark, folder), _target(spark, folder), limit), f"{run}/parts")
    return read_snapshot(spark, f"{run}/parts")


def versioned_target_load(spark: SparkSession, folder: str, at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Today's by-key documents loaded into a target that keeps every earlier version, written as a new snapshot."""
    stored = versions.first_versions(_target(spark, folder))
    loaded = versions.load_versions(stored, _incoming(spark, folder), SPEC.doc_keys, at, _incoming_keys(spark, folder))
    target = f"{new_run_folder(spark, 'versioned_target_load')}/versions"
    write_snapshot(loaded, target)
    return read_snapshot(spark, target)


def restore_source_tables(spark: SparkSession, folder: str, updated_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """The source tables rebuilt from the stored documents: five new tables, returned as one with each row's table.

    Columns that a table lacks are null.
    """
    run, rows = new_run_folder(spark, "restore_source_tables"), None
    for name, table in restored_tables(_target(spark, folder), SPEC, updated_at).items():
        write_snapshot(table, f"{run}/{name}")
        restored = read_snapshot(spark, f"{run}/{name}").withColumn("table_name", F.lit(name))
        rows = restored if rows is None else rows.unionByName(restored, allowMissingColumns=True)
    return rows.select("table_name", *[c for c in rows.columns if c not in ("table_name", "updated_at")], "updated_at")


# ---------------------------------------------------------------- control figures


def migration_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every source row and amount by what a by-key migration does with it."""
    return controls.control_totals(_tables(spark, folder), SPEC, AMOUNTS)


def policy_book_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents by branch, policy type and issue year, with subtotals."""
    return controls.book_summary(_target(spark, folder))


# ---------------------------------------------------------------- keyed load


def _incoming(spark: SparkSession, folder: str) -> DataFrame:
    return nest.fold_tables_by_key(_tables(spark, folder), SPEC)


def _incoming_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The keys of today's by-key documents: the parent's distinct keys, without folding."""
    return read_table(spark, folder, "policy").select(
        *[F.col(c.source).alias(c.flat) for c in SPEC.key]).distinct()


def upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Today's by-key documents merged into the stored target."""
    return L.upsert(_target(spark, folder), _incoming(spark, folder), SPEC.doc_keys,
                    incoming_keys=_incoming_keys(spark, folder))


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one row in the target and in the parent table."""
    target = L.duplicate_keys(_target(spark, folder).select(*SPEC.doc_keys), SPEC.doc_keys)
    parent = L.duplicate_keys(read_table(spark, folder, "policy").select(*SPEC.source_keys), SPEC.source_keys)
    return target.select(F.lit(TARGET_TABLE).alias("table_name"), F.col("policyNo").alias("policy_no"),
                         F.col("owningLocation").alias("owning_location"), F.col("copies").cast("bigint")).unionByName(
        parent.select(F.lit("policy").alias("table_name"), "policy_no", "owning_location", F.col("copies").cast("bigint")))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write-batch numbers of today's by-key documents in key order."""
    return L.assign_batches(_incoming_keys(spark, folder), SPEC.doc_keys)


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    numbers = assign_batches(spark, folder).alias("n")
    same = F.lit(True)
    for k in SPEC.doc_keys:
        same = same & F.col(f"d.{k}").eqNullSafe(F.col(f"n.{k}"))
    incoming = _incoming(spark, folder).alias("d").join(numbers, same).select("d.*", "n.batch")
    return L.merge_with_outcome(_target(spark, folder), incoming, SPEC.doc_keys, carry=["batch"],
                                incoming_keys=_incoming_keys(spark, folder))


def upsert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, documents inserted and documents really updated."""
    return L.upsert_metrics(_merged(spark, folder))


def partial_failure_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming document labelled applied, rejected or not attempted."""
    batched = assign_batches(spark, folder)
    return L.split_failures(batched, M.valid_document(SPEC))


def empty_load_noop(spark: SparkSession, folder: str) -> DataFrame:
    """A load of no documents: the target comes back untouched."""
    run = new_run_folder(spark, "empty_load_noop")
    tables = _tables(spark, folder)
    tables["policy"] = tables["policy"].where(F.col("policy_no") < 0)
    target = _target(spark, folder)
    res = M.guarded_load(spark, target, nest.fold_tables_by_key(tables, SPEC), run, keys=SPEC.doc_keys,
                         run_id="empty_load_noop", ts=AUDIT_TS, empty_probe=tables["policy"])
    return res.read_target(spark, target)


def load_audit_table(spark: SparkSession, folder: str, run_id: str = "r1", ts: dt.datetime = AUDIT_TS) -> DataFrame:
    """Audit records of today's load, appended to an audit table and read back."""
    run = new_run_folder(spark, "load_audit_table")
    L.append_audit(L.batch_audit_records(upsert_metrics(spark, folder), run_id, ts), f"{run}/audit")
    return read_snapshot(spark, f"{run}/audit")


def update_field_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per document field, how many stored documents today's load would change in that field."""
    return L.changed_fields(_target(spark, folder), _incoming(spark, folder), SPEC.doc_keys)


def stale_target_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents whose policy key no longer has a policy row in the source."""
    keys = read_table(spark, folder, "policy").select(
        *[F.col(c.source).alias(c.flat) for c in SPEC.key]).distinct()
    stale = L.missing_from_source(_target(spark, folder), keys, SPEC.doc_keys)
    return stale.select("policyNo", "owningLocation", "policyType", "sumAssured", "remarks")


def target_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the target before and after today's merge, with its outcome."""
    return _merged(spark, folder).select(*SPEC.doc_keys, "outcome")


# ---------------------------------------------------------------- logs


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_TABLE)


def parse_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every log line; unparsed lines also go to a quarantine folder."""
    parsed = logs.parse_lines(_log(spark, folder))
    run = new_run_folder(spark, "parse_load_log")
    write_snapshot(parsed, f"{run}/parsed")
    out = read_snapshot(spark, f"{run}/parsed")
    write_snapshot(out.where(F.col("kind").isNull()).select("log_file", "line"), f"{run}/quarantine")
    return out


def load_runs_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs per log file, split at gaps over a minute, with their totals."""
    return logs.load_runs(logs.parsed_unique(_log(spark, folder)))


def load_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which loads kept failing until one succeeded."""
    return logs.outages(load_runs_from_log(spark, folder))


def daily_load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: batches, inserted, updated, empty loads and errors."""
    return logs.daily_totals(logs.parsed_unique(_log(spark, folder)))


def load_errors_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per error class: occurrences, first and last time, days affected."""
    return logs.errors_by_class(logs.parsed_unique(_log(spark, folder)))


# ---------------------------------------------------------------- sketches


def approx_distinct_policies_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct policy numbers per branch."""
    return approx.approx_distinct_by(read_table(spark, folder, "policy"), "owning_location", "policy_no").withColumnRenamed(
        "distinct_estimate", "distinct_policies")


def approx_sum_assured_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the sum assured."""
    return approx.approx_quantiles(read_table(spark, folder, "policy"), "sum_assured")


def approx_heavy_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policy keys holding at least 1% of all rider rows."""
    return approx.heavy_hitters(read_table(spark, folder, "rider"), SPEC.source_keys, 0.01)


# ---------------------------------------------------------------- operators


def child_present_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Nominee rows whose tail is present."""
    return nest.child_present_filter(read_table(spark, folder, "nominee"))


def left_join_five_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The flat left join of policy to its four child tables."""
    return nest.flat_extract(_tables(spark, folder), SPEC)


def left_join_six_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The flat left join repeated per holder."""
    return nest.flat_extract(_tables(spark, folder, SOURCE_TABLES), SPEC, with_holder=True)


def group_by_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct attribute tuples of the landed extract with their row counts."""
    return nest.group_by_attributes(_extract(spark, folder), SPEC)


def collect_nominees_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute tuple of the landed extract, the distinct nominee structs."""
    return nest.collect_by_value(_extract(spark, folder), SPEC, "nomineeDetails")


def collect_riders_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute tuple of the landed extract, the distinct rider structs."""
    return nest.collect_by_value(_extract(spark, folder), SPEC, "riderDetails")


def first_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The least landed extract row per key."""
    return nest.first_row_per_key(_extract(spark, folder), SPEC)


def collect_nominees_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key of the landed extract, one nominee per present tail."""
    return nest.collect_by_key(_extract(spark, folder), SPEC, "nomineeDetails")


def collect_riders_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key of the landed extract, one rider per present tail."""
    return nest.collect_by_key(_extract(spark, folder), SPEC, "riderDetails")


def embed_bank_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Each bank row folded into a payout-account struct."""
    return nest.embed_struct(read_table(spark, folder, "bank"), SPEC, "neftDetails")


def embed_annuity_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Each annuity row folded into an annuity struct."""
    return nest.embed_struct(read_table(spark, folder, "annuity"), SPEC, "annuityDetails")


def nest_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """By-value documents of the landed extract."""
    return nest.nest_by_value(_extract(spark, folder), SPEC)


def nest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """By-key documents of the landed extract."""
    return nest.nest_by_key(_extract(spark, folder), SPEC)


def nest_tables_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """By-key documents straight from the five tables."""
    return nest.fold_tables_by_key(_tables(spark, folder), SPEC)


def nest_tables_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """By-value documents straight from the five tables."""
    return nest.fold_tables_by_value(_tables(spark, folder), SPEC)


def unnest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents flattened back to rows."""
    return quality.unnest_documents(_target(spark, folder), SPEC)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Rider rows with camelCase names."""
    mapping = {"policy_no": "policyNo", "owning_location": "owningLocation", "key_tail": "rkeyTail",
               "rider_type": "riderType", "rider_sum_assured": "riderSumAssured", "rider_premium": "riderPremium"}
    return nest.project_rename(read_table(spark, folder, "rider"), mapping)


def date_to_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Policy dates as midnight timestamps."""
    p = read_table(spark, folder, "policy")
    return p.select("policy_no", "owning_location", conv.date_to_midnight("issue_date").alias("issue_date"),
                    conv.date_to_midnight("maturity_date").alias("maturity_date"),
                    conv.date_to_midnight("updated_at").alias("updated_at"))


def decimal_to_decimal128(spark: SparkSession, folder: str) -> DataFrame:
    """Rider amounts carried exactly, with their plain-text forms."""
    r = read_table(spark, folder, "rider")
    out = conv.normalize_types(r.select("policy_no", "owning_location", "key_tail", "rider_sum_assured", "rider_premium"))
    return out.select("*", conv.decimal_text("rider_sum_assured").alias("rider_sum_assured_text"),
                      conv.decimal_text("rider_premium").alias("rider_premium_text"))


def normalize_types(spark: SparkSession, folder: str) -> DataFrame:
    """The landed extract with every top-level date as a midnight timestamp."""
    return conv.normalize_types(_extract(spark, folder))


# ---------------------------------------------------------------- quality


def _children(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _tables(spark, folder, CHILDREN)


def source_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: rows, keys, null keys, repeated keys, exact repeated rows."""
    return quality.source_key_profile(_tables(spark, folder, SOURCE_TABLES), SPEC.source_keys, SOURCE_TABLES)


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct nominee rows with their number of copies."""
    return quality.duplicate_rows(read_table(spark, folder, "nominee"))


def conflicting_parent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Policy keys whose rows disagree in their attributes."""
    return quality.conflicting_parents(read_table(spark, folder, "policy"), SPEC.source_keys,
                                       [c.source for c in SPEC.header])


def orphan_children(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows with no policy, per table and key."""
    return quality.orphan_children(read_table(spark, folder, "policy"), _children(spark, folder), SPEC.source_keys)


def policies_missing_children(spark: SparkSession, folder: str) -> DataFrame:
    """Per child table, policy keys without a child row."""
    return quality.policies_missing_children(read_table(spark, folder, "policy"), _children(spark, folder),
                                             SPEC.source_keys)


def repeated_child_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Nominee and rider tails used more than once with different values."""
    keys = SPEC.source_keys
    parts = []
    for arr in SPEC.arrays:
        values = [c.source for c in arr.others]
        parts.append(quality.repeated_tails(read_table(spark, folder, arr.table), keys, arr.tail.source, values, arr.table))
    return parts[0].unionByName(parts[1])


def key_hygiene_report(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows that miss their policy only by the case or padding of the branch code."""
    return quality.key_hygiene(read_table(spark, folder, "policy"), _children(spark, folder), SPEC.source_keys)


def quarantine_invalid_children(spark: SparkSession, folder: str) -> DataFrame:
    """Nominee and rider rows a by-key document cannot use, with the reason.

    The classified rows are written once, split into folders by status, so
    the valid rows and the quarantine are separate outputs.
    """
    run = new_run_folder(spark, "quarantine_invalid_children")
    policy = read_table(spark, folder, "policy")
    classified = {}
    for arr in SPEC.arrays:
        rows = quality.classify_children(policy, read_table(spark, folder, arr.table), SPEC.source_keys, arr.tail.source)
        rows.write.mode("errorifexists").partitionBy("status").parquet(f"{run}/{arr.table}")
        # An empty table writes no file to read a schema from.
        classified[arr.table] = spark.read.schema(rows.schema).parquet(f"{run}/{arr.table}")
    return quality.quarantine(classified, SPEC.source_keys, "key_tail")


def by_value_by_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose by-value and by-key documents differ in count or array sizes."""
    sizes = quality.by_value_by_key_sizes(_tables(spark, folder), SPEC)
    differs = (F.col("value_documents") != 1) | (F.col("value_nominees") != F.col("key_nominees")) | (
        F.col("value_riders") != F.col("key_riders"))
    return sizes.where(differs).select("policyNo", "owningLocation", "value_documents", "value_nominees",
                                       "key_nominees", "value_riders", "key_riders")


def reconcile_source_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: documents in today's source and in the target, overlap and sums assured."""
    return quality.reconcile(_incoming(spark, folder), _target(spark, folder), SPEC.doc_keys,
                             "owningLocation", "sumAssured")


def child_fanout_top_policies(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 keys with the most flat-join rows."""
    return quality.child_fanout_top(_tables(spark, folder), SPEC, 20).withColumnRenamed(
        "nominee_rows", "nominee_rows").select("rank", "policyNo", "owningLocation", "flat_rows", "nominee_rows",
                                               "rider_rows")


def heavy_keys_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least 0.1% of a child table's rows.

    Shares are taken over rows with a fully present key (only those can match
    a policy); ``splits`` is the number of parts of 50,000 rows the key fills.
    """
    from docfold.operators.join import keys_over_share

    keys = SPEC.source_keys
    parts = []
    for name in CHILDREN:
        rows = read_table(spark, folder, name).where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
        hot = keys_over_share(rows.select(*keys), keys, 0.001)
        parts.append(hot.select(
            F.lit(name).alias("table_name"), *keys, F.col("rows").cast("bigint").alias("rows"), "share",
            F.ceil(F.col("rows") / 50_000).cast("int").alias("splits")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_bank_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Bank rows whose account number or branch code would be rejected at payout."""
    return quality.invalid_accounts(read_table(spark, folder, "bank"), SPEC.source_keys)


def relationship_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each nominee relationship, to agree on one form before documents are compared."""
    return quality.label_variants(read_table(spark, folder, "nominee"), "relationship")


def document_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents per pair of nominee and rider array lengths."""
    return quality.document_size_profile(_target(spark, folder), ["nomineeDetails", "riderDetails"],
                                         ["nominees", "riders"])


# ---------------------------------------------------------------- sources and sinks


def parquet_stage_write(spark: SparkSession, folder: str) -> DataFrame:
    """The landed extract written over an older snapshot and read back."""
    run = new_run_folder(spark, "parquet_stage_write")
    # The older snapshot: an extract of today's tables, replaced by the landed one.
    write_stage(nest.flat_extract(_tables(spark, folder), SPEC), f"{run}/stage")
    write_stage(_extract(spark, folder), f"{run}/stage")
    return read_stage(spark, f"{run}/stage")


def parquet_stage_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored target written as a nested snapshot and read back."""
    run = new_run_folder(spark, "parquet_stage_scan")
    write_stage(_target(spark, folder), f"{run}/stage")
    return read_stage(spark, f"{run}/stage")


def document_upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The landed extract's by-value documents upserted into a new target snapshot."""
    run = new_run_folder(spark, "document_upsert_sink")
    docs = M.by_value_incoming(nest.nest_by_value(_extract(spark, folder), SPEC), SPEC)
    return write_documents_to_snapshot(spark, docs, _target(spark, folder), SPEC.doc_keys, f"{run}/target")


def export_documents_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents as typed JSON lines, also written to a folder."""
    run = new_run_folder(spark, "export_documents_json")
    return export_json_lines(_target(spark, folder), SPEC.doc_keys, f"{run}/json")


def preview_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The first five policy rows in key order."""
    policy = read_table(spark, folder, "policy")
    return policy.orderBy(*ordered_columns(policy.columns)).limit(5)


# ---------------------------------------------------------------- streaming


def _table_paths(folder: str, names) -> dict[str, str]:
    from docfold.sources.tables import table_path

    return {n: table_path(folder, n) for n in names}


def stream_nest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """By-key documents maintained by a streaming query over the five tables."""
    from docfold.streaming import documents as SD
    from docfold.streaming.sources import stream_tables

    run = new_run_folder(spark, "stream_nest_by_key")
    streams = stream_tables(spark, _table_paths(folder, FIVE), FIVE)
    SD.maintain_documents(streams, SPEC, run).awaitTermination()
    return SD.current_documents(spark, run, SPEC)


def stream_upsert_target(spark: SparkSession, folder: str) -> DataFrame:
    """The stored target kept merged with documents rebuilt as source rows stream in."""
    from docfold.streaming import documents as SD
    from docfold.streaming.sources import stream_tables

    run = new_run_folder(spark, "stream_upsert_target")
    streams = stream_tables(spark, _table_paths(folder, FIVE), FIVE)
    SD.maintain_target(spark, streams, SPEC, _target(spark, folder), run).awaitTermination()
    return SD.latest_target(spark, run)


def stream_load_log_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily load totals maintained by a streaming query over the log lines."""
    from docfold.streaming import logs as SL
    from docfold.streaming.sources import stream_table
    from docfold.sources.tables import table_path

    run = new_run_folder(spark, "stream_load_log_totals")
    SL.maintain_daily_totals(stream_table(spark, table_path(folder, LOG_TABLE)), run).awaitTermination()
    return SL.latest_totals(spark, run)
