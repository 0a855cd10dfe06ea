"""Keyed load: merge semantics, guards, batches, partial failure and audit."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docfold.operators import load as L
from docfold.operators import nest
from docfold.plans import migrate as M
from docfold.spec import POLICY_SPEC as S
from tests.fixtures import edge_tables
from tests.helpers import assert_same_multiset

KEYS = S.doc_keys
TS = dt.datetime(2026, 12, 31)


def _target_from(docs):
    return docs.withColumn("remarks", F.lit(None).cast("string"))


def _folder():
    return tempfile.mkdtemp(prefix="docfold-load-", dir="/tmp")


def _docs(spark):
    return nest.fold_tables_by_key(edge_tables(spark), S)


def test_loading_twice_changes_nothing(spark):
    docs = _docs(spark)
    target = _target_from(docs.limit(0))
    first = M.guarded_load(spark, target, docs, _folder(), keys=KEYS, run_id="a", ts=TS)
    t1 = first.read_target(spark)
    second = M.guarded_load(spark, t1, docs, _folder(), keys=KEYS, run_id="b", ts=TS)
    audit = spark.read.parquet(second.audit).collect()
    assert [(r.inserted, r.updated) for r in audit] == [(0, 0)]
    assert_same_multiset(t1, second.read_target(spark))


def test_merge_replaces_whole_fields_and_keeps_target_only_fields(spark):
    docs = _docs(spark)
    target = _target_from(docs).withColumn("remarks", F.lit("keep me"))
    changed = docs.withColumn(
        "sumAssured", F.when(F.col("policyNo") == 1, F.lit(None)).otherwise(F.col("sumAssured"))
    ).withColumn(
        "riderDetails", F.when(F.col("policyNo") == 1, F.slice("riderDetails", 1, 1)).otherwise(F.col("riderDetails"))
    ).where(F.col("policyNo") != 0)
    merged = L.merge_with_outcome(target, changed, KEYS)
    rows = {(r.policyNo, r.owningLocation): r for r in merged.collect()}
    one = rows[(1, "CHN")]
    assert one.sumAssured is None and len(one.riderDetails) == 1 and one.remarks == "keep me"
    assert one.outcome == "updated"
    assert rows[(0, "CHN")].outcome == "kept" and rows[(0, "CHN")].sumAssured == Decimal("100.00")
    assert rows[(2, "DEL")].outcome == "unchanged"
    assert rows[(7, None)].outcome in ("updated", "unchanged")
    new = L.merge_with_outcome(target.where(F.col("policyNo") != 4), docs, KEYS)
    four = new.where(F.col("policyNo") == 4).collect()[0]
    assert four.outcome == "inserted" and four.remarks is None


def test_repeated_target_key_fails_before_any_write(spark):
    docs = _docs(spark)
    target = _target_from(docs)
    target = target.unionByName(target.where(F.col("policyNo") == 2))
    folder = _folder()
    with pytest.raises(L.DuplicateKeyError):
        M.guarded_load(spark, target, docs, folder, keys=KEYS, run_id="x", ts=TS)
    assert not os.path.exists(f"{folder}/target")


def test_empty_input_leaves_target_untouched(spark):
    docs = _docs(spark)
    target = _target_from(docs)
    target = target.unionByName(target.where(F.col("policyNo") == 2))
    folder = _folder()
    res = M.guarded_load(spark, target, docs.limit(0), folder, keys=KEYS, run_id="e", ts=TS)
    assert res.target is None
    assert not os.path.exists(f"{folder}/target")
    (rec,) = spark.read.parquet(res.audit).collect()
    assert rec.level == "INFO" and rec.batch is None and rec.error is None


def _numbered(spark, n):
    return spark.range(n).select(F.col("id").alias("policyNo"), F.lit("CHN").alias("owningLocation"),
                                 F.lit("x").alias("policyType"))


def test_batches_of_ten(spark):
    batches = L.assign_batches(_numbered(spark, 25).repartition(4), KEYS, batch_size=10)
    counts = {r.batch: r["count"] for r in batches.groupBy("batch").count().collect()}
    assert counts == {1: 10, 2: 10, 3: 5}
    first = batches.where("batch = 1").agg(F.max("policyNo")).first()[0]
    assert first == 9


def test_nulls_sort_first_in_batches(spark):
    docs = _numbered(spark, 12).withColumn(
        "owningLocation", F.when(F.col("policyNo") == 5, F.lit(None)).otherwise(F.col("owningLocation")))
    docs = docs.unionByName(spark.createDataFrame([(5, "AAA", "x")], "policyNo bigint, owningLocation string, policyType string"))
    batches = L.assign_batches(docs, KEYS, batch_size=6)
    pos = {(r.policyNo, r.owningLocation): r.batch for r in batches.collect()}
    assert pos[(5, None)] == 1 and pos[(5, "AAA")] == 2


def test_partial_failure_split(spark):
    docs = _numbered(spark, 25).withColumn(
        "owningLocation", F.when(F.col("policyNo") == 11, F.lit(None)).otherwise(F.col("owningLocation")))
    labelled = L.split_failures(L.assign_batches(docs, KEYS, batch_size=10), F.col("owningLocation").isNotNull())
    counts = {r.status: r["count"] for r in labelled.groupBy("status").count().collect()}
    assert counts == {"applied": 19, "rejected": 1, "not_attempted": 5}


def test_load_with_failure_and_resume(spark):
    docs = _numbered(spark, 25).withColumn(
        "owningLocation", F.when(F.col("policyNo") == 11, F.lit(None)).otherwise(F.col("owningLocation")))
    target = docs.limit(0).withColumn("remarks", F.lit(None).cast("string"))
    valid = F.col("owningLocation").isNotNull()
    folder = _folder()
    _, first = M.load_with_failure(spark, target, docs, f"{folder}/a1", valid=valid, keys=KEYS, ts=TS,
                                   batch_size=10)
    assert first.read_target(spark).count() == 19
    audit = spark.read.parquet(first.audit).orderBy(F.col("batch").asc_nulls_last()).collect()
    assert [(r.level, r.batch, r.inserted) for r in audit] == [("INFO", 1, 10), ("INFO", 2, 9), ("ERROR", None, None)]
    assert spark.read.parquet(f"{folder}/a1/quarantine").count() == 1
    second = M.guarded_load(spark, first.read_target(spark), docs.where(valid), f"{folder}/a2", keys=KEYS,
                            run_id="a2", ts=TS, batch_size=10)
    once = M.guarded_load(spark, target, docs.where(valid), f"{folder}/once", keys=KEYS, run_id="o", ts=TS,
                          batch_size=10)
    assert_same_multiset(second.read_target(spark), once.read_target(spark))


def test_least_by_value_document_wins(spark):
    t = edge_tables(spark)
    incoming = M.by_value_incoming(nest.fold_tables_by_value(t, S), S)
    (five,) = incoming.where("policyNo = 5").collect()
    assert five.neftDetails.bankName == "Alpha Bank"
    assert incoming.count() == 9
    assert dict(incoming.dtypes)["issueDate"] == "timestamp_ntz"
    assert "age" in incoming.schema["nomineeDetails"].dataType.elementType.names


def test_repeated_target_key_fails_before_input_is_staged(spark):
    docs = _docs(spark)
    target = _target_from(docs)
    target = target.unionByName(target.where(F.col("policyNo") == 2))
    folder = _folder()
    with pytest.raises(L.DuplicateKeyError):
        M.guarded_load(spark, target, docs, folder, keys=KEYS, run_id="x", ts=TS)
    assert os.listdir(folder) == []


@pytest.mark.parametrize("lead_type", ["bigint", "string"])
def test_batches_equal_a_global_numbering(spark, lead_type):
    docs = spark.range(1000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 1009).cast(lead_type).alias("policyNo"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.concat(F.lit("L"), (F.col("id") % 3).cast("string")))
        .alias("owningLocation"),
    ).dropDuplicates(["policyNo", "owningLocation"])
    got = {(r.policyNo, r.owningLocation): r.batch for r in L.assign_batches(docs, KEYS, batch_size=7).collect()}

    def order(k):
        return tuple((v is not None, v) for v in k)

    expected = {k: i // 7 + 1 for i, k in enumerate(sorted(got, key=order))}
    assert got == expected
