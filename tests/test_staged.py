"""The staged migration: stages rerun alone give the same snapshots; runs keep to their folders."""

import os
import tempfile

from docfold.plans import migrate as M
from docfold.sources.stage import read_stage, write_stage
from docfold.sources.tables import read_table, read_tables
from tests.helpers import assert_same_multiset

FIVE = ["policy", "nominee", "rider", "annuity", "bank"]


def _files(folder):
    return sorted(os.path.join(r, f) for r, _, fs in os.walk(folder) for f in fs)


def test_stage_reruns_and_separate_runs(spark, sf0001):
    tables = read_tables(spark, sf0001, FIVE)
    target = read_table(spark, sf0001, "policy_master")
    run_a = tempfile.mkdtemp(prefix="docfold-staged-a-", dir="/tmp")
    run_b = tempfile.mkdtemp(prefix="docfold-staged-b-", dir="/tmp")
    # Kept as rows: a rerun replaces the snapshots these are read from.
    docs = M.migrate_staged(spark, tables, target, run_a)
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    first_target = read_stage(spark, f"{run_a}/target")
    first_target = spark.createDataFrame(first_target.collect(), first_target.schema)
    before = _files(run_a)
    M.migrate_staged(spark, tables, target, run_b)
    assert _files(run_a) == before
    again = M.transform_stage(spark, run_a)
    assert_same_multiset(docs, again)
    assert_same_multiset(M.load_stage(spark, run_a, target), first_target)
    value_docs, value_target = M.migrate_by_value(spark, tables, target, f"{run_b}/direct")
    assert_same_multiset(docs, value_docs)
    assert_same_multiset(first_target, value_target)


def test_stage_write_replaces_the_snapshot_also_by_an_empty_one(spark, tmp_path):
    folder = str(tmp_path / "stage")
    old = write_stage(spark.range(5), folder)
    write_stage(spark.range(100, 103), folder)
    assert sorted(r.id for r in read_stage(spark, folder).collect()) == [100, 101, 102]
    assert not os.path.exists(old)
    write_stage(spark.range(0), folder)
    assert read_stage(spark, folder).count() == 0


def test_staged_jobs_run_on_an_empty_source(spark, sf0001):
    tables = {k: v.limit(0) for k, v in read_tables(spark, sf0001, FIVE).items()}
    run = tempfile.mkdtemp(prefix="docfold-staged-empty-", dir="/tmp")
    assert M.migrate_staged(spark, tables, read_table(spark, sf0001, "policy_master"), run).count() == 0
