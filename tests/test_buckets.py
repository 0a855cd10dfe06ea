"""A target in buckets equals the plain merge and leaves untouched buckets' files alone."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from docfold.operators import load as L
from docfold.operators import nest
from docfold.sources import buckets as B
from docfold.sources.tables import read_table, read_tables
from docfold.spec import POLICY_SPEC as S
from tests.helpers import assert_same_multiset

FIVE = ["policy", "nominee", "rider", "annuity", "bank"]


def files(target):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{target}/data/**/*.parquet", recursive=True)}


def test_small_load_rewrites_only_its_buckets(spark, sf0001, tmp_path):
    stored, target = read_table(spark, sf0001, "policy_master"), f"{tmp_path}/target"
    incoming = nest.fold_tables_by_key(read_tables(spark, sf0001, FIVE), S)
    B.create_target(stored, target, S.doc_keys, buckets=32)
    assert_same_multiset(B.read_target(spark, target), stored)

    before = files(target)
    some = incoming.orderBy(*S.doc_keys).limit(4)
    done = B.load_into_target(some, target, S.doc_keys)
    assert 1 <= len(done.rewritten) <= 4 and done.version == 1
    after = files(target)
    assert before.items() <= after.items()
    assert {int(p.split("bucket=")[1].split("/")[0]) for p in after.keys() - before.keys()} == set(done.rewritten)
    assert_same_multiset(B.read_target(spark, target), L.upsert(stored, some, S.doc_keys))
    assert_same_multiset(B.read_target(spark, target, version=0), stored)

    whole = B.load_into_target(incoming, target, S.doc_keys)
    assert_same_multiset(B.read_target(spark, target), L.upsert(stored, incoming, S.doc_keys))
    again = B.load_into_target(incoming, target, S.doc_keys)
    assert (again.version, again.inserted, again.updated, again.rewritten) == (whole.version, 0, 0, ())


def test_empty_and_repeated_targets(spark, tmp_path):
    schema = "k long, v string"
    some = spark.createDataFrame([(None, "a"), (1, None)], schema)
    B.create_target(some.limit(0), f"{tmp_path}/a", ["k"], buckets=4)
    assert B.read_target(spark, f"{tmp_path}/a").count() == 0
    assert B.load_into_target(some.limit(0), f"{tmp_path}/a", ["k"]).version == 0
    assert B.load_into_target(some, f"{tmp_path}/a", ["k"]).inserted == 2
    changed = some.withColumn("v", F.lit("b"))
    assert B.load_into_target(changed, f"{tmp_path}/a", ["k"]).updated == 2
    assert_same_multiset(B.read_target(spark, f"{tmp_path}/a"), changed)
    with pytest.raises(L.DuplicateKeyError):
        B.create_target(some.union(some), f"{tmp_path}/b", ["k"])
    assert not B.has_versions(spark, f"{tmp_path}/b")
