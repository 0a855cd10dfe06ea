"""A reload builds only documents whose source rows changed."""

import datetime as dt

from pyspark.sql import functions as F

from docfold.operators import load as L
from docfold.operators import nest
from docfold.operators.digests import changed_keys, source_digests
from docfold.plans.migrate import Reload, reload_changed
from docfold.sources.buckets import create_target, read_target
from docfold.sources.stage import newest_version, write_stage
from docfold.spec import POLICY_SPEC as S
from tests.fixtures import edge_tables
from tests.helpers import assert_same_multiset


def keys(df):
    return {tuple(r) for r in df.collect()}


def test_every_kind_of_change_is_noticed(spark):
    tables = edge_tables(spark)
    before = source_digests(tables, S)
    assert before.count() == 9  # the orphan nominee's key has no document

    def changed(**other):
        return keys(changed_keys(source_digests(tables | other, S), before, S))

    nominee, policy, bank = tables["nominee"], tables["policy"], tables["bank"]
    assert changed() == set()
    assert changed(nominee=nominee.orderBy(F.desc("nominee_name")).repartition(3)) == set()
    assert changed(nominee=nominee.withColumn("updated_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))) == set()
    assert changed(nominee=nominee.where("nominee_name != 'Meena'")) == {(1, "CHN")}
    assert changed(nominee=nominee.where("key_tail != 0 OR key_tail IS NULL")) == set()  # never part of a document
    assert changed(bank=bank.withColumn("bank_name", F.when(F.col("policy_no") == 1, F.lit(None)).otherwise(F.col("bank_name")))) == {(1, "CHN")}
    assert changed(policy=policy.withColumn("sum_assured", F.when(F.col("owning_location").isNull(), 1).otherwise(F.col("sum_assured")).cast("decimal(15,2)"))) == {(7, None)}
    # A value that moves to the next field of its kind leaves the same values in the same order.
    one = nominee.where("policy_no = 6").withColumn("relationship", F.lit(None).cast("string"))
    moved = one.withColumns({"relationship": F.col("nominee_name"), "nominee_name": F.col("relationship")})
    assert keys(changed_keys(source_digests(tables | {"nominee": moved}, S), source_digests(tables | {"nominee": one}, S), S)) == {(6, "DEL")}


def test_reloads_equal_plain_loads(spark, tmp_path):
    tables, target = edge_tables(spark), f"{tmp_path}/target"
    stored = nest.fold_tables_by_key(tables, S).limit(0)
    create_target(stored, target, S.doc_keys, buckets=4)
    assert reload_changed(spark, tables, target) == Reload(9, 9, 9, 0)
    assert reload_changed(spark, tables, target) == Reload(9, 0, 0, 0)
    first = nest.fold_tables_by_key(tables, S)
    assert_same_multiset(read_target(spark, target), first)

    # A rider goes, a policy goes (its document stays), and a row comes twice (its document is the same).
    later = tables | {
        "rider": tables["rider"].where("key_tail != 2"),
        "policy": tables["policy"].where("policy_no != 3"),
        "nominee": tables["nominee"].union(tables["nominee"].where("policy_no = 6")),
    }
    assert reload_changed(spark, later, target) == Reload(8, 2, 0, 1)
    assert_same_multiset(read_target(spark, target), L.upsert(first, nest.fold_tables_by_key(later, S), S.doc_keys))
    # The policy comes back as it was: it is built again, as nothing is known of it.
    assert reload_changed(spark, tables, target) == Reload(9, 3, 0, 1)
    assert_same_multiset(read_target(spark, target), first)
    nothing = {name: table.limit(0) for name, table in tables.items()}
    assert reload_changed(spark, nothing, target) == Reload(0, 0, 0, 0)


def test_a_reload_without_changes_stores_no_digests_again(spark, tmp_path):
    tables, target = edge_tables(spark), f"{tmp_path}/target"
    create_target(nest.fold_tables_by_key(tables, S).limit(0), target, S.doc_keys, buckets=4)
    reload_changed(spark, tables, target)
    stored = newest_version(spark, f"{target}/digests")
    assert reload_changed(spark, tables, target).folded == 0
    assert newest_version(spark, f"{target}/digests") == stored
    # Digests of another form tell nothing: all documents are built, and today's digests stored.
    write_stage(source_digests(tables, S).withColumnRenamed("digest_a", "other"), f"{target}/digests")
    assert reload_changed(spark, tables, target) == Reload(9, 9, 0, 0)
    assert reload_changed(spark, tables, target) == Reload(9, 0, 0, 0)
