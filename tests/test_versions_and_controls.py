"""Versioned loads, restored tables and control figures (policies and people are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docfold.operators import controls, nest, versions
from docfold.operators.load import upsert
from docfold.operators.restore import restored_tables
from docfold.spec import POLICY_SPEC as SPEC
from tests.helpers import assert_same_multiset

DAYS = [dt.datetime(2026, 1, day) for day in range(1, 6)]
KEYS = ["id", "place"]


def docs(spark, rows, notes=False):
    return spark.createDataFrame(rows, "id long, place string, items array<struct<a:long>>" + (", notes string" if notes else ""))


def test_versions_of_three_loads(spark):
    start = docs(spark, [(1, "x", [(1,)], "call back"), (2, None, [(1,), (2,)], None), (3, "x", None, "old")], notes=True)
    first = docs(spark, [(1, "x", [(5,)]), (2, None, [(1,), (2,)]), (4, "x", [])])
    second = docs(spark, [(2, None, [(2,), (1,)]), (1, "x", [(5,)])])  # other order of elements: another version
    v0 = versions.first_versions(start)
    v1 = versions.load_versions(v0, first, KEYS, DAYS[1])
    v2 = versions.load_versions(v1, second, KEYS, DAYS[3])
    found = sorted(((r.id, r.validFrom, r.validTo, r.notes) for r in v2.collect()), key=str)
    assert found == sorted([
        (1, None, DAYS[1], "call back"), (1, DAYS[1], None, "call back"), (2, None, DAYS[3], None), (2, DAYS[3], None, None),
        (3, None, None, "old"), (4, DAYS[1], None, None),
    ], key=str)
    assert_same_multiset(versions.load_versions(v2, second, KEYS, DAYS[4]), v2)
    assert_same_multiset(versions.as_of(v2), upsert(upsert(start, first, KEYS), second, KEYS))
    assert_same_multiset(versions.as_of(v2, DAYS[0]), start)
    assert_same_multiset(versions.as_of(v2, DAYS[2]), versions.as_of(v1))


def test_two_open_versions_stop_a_load(spark):
    twice = versions.first_versions(docs(spark, [(1, None, []), (1, None, [])]))
    with pytest.raises(Exception, match="1"):
        versions.load_versions(twice, docs(spark, [(2, "x", [])]), KEYS, DAYS[0])


TABLES = {
    "policy": "policy_type string, issue_date date, maturity_date date, sum_assured decimal(15,2)",
    "nominee": "nominee_name string, relationship string, nominee_age long, key_tail long",
    "rider": "key_tail long, rider_type string, rider_sum_assured decimal(15,2), rider_premium decimal(15,2)",
    "annuity": "annuity_frequency string, annuity_type string, annuity_amount decimal(15,2)",
    "bank": "bank_name string, account_number string, ifsc_code string, account_holder_name string",
}


def tables(spark, **rows):
    keys = "policy_no long, owning_location string, "
    return {name: spark.createDataFrame(rows.get(name, []), keys + columns) for name, columns in TABLES.items()}


def test_restored_tables_fold_to_the_same_documents(spark):
    day = dt.date(2020, 2, 29)
    source = tables(
        spark,
        policy=[(1, "A", "Term", day, None, Decimal(5)), (2, "A", None, None, day, None)],
        nominee=[(1, "A", "Ann", "Wife", 40, 1), (1, "A", None, None, None, 2)],
        rider=[(1, "A", 7, "Death", Decimal(3), None)],
        annuity=[(2, "A", None, None, Decimal("1.50"))],
        bank=[(1, "A", None, None, None, None)],
    )
    stored = nest.fold_tables_by_key(source, SPEC)
    restored = restored_tables(stored, SPEC, DAYS[0])
    assert {n: t.count() for n, t in restored.items()} == {"policy": 2, "nominee": 2, "rider": 1, "annuity": 1, "bank": 0}
    for name, table in restored.items():
        assert table.drop("updated_at").dtypes == source[name].dtypes
    assert_same_multiset(nest.fold_tables_by_key(restored, SPEC), stored)


def test_every_source_row_is_accounted_for(spark):
    source = tables(
        spark,
        policy=[(1, "A", "x", None, None, Decimal(5)), (1, "A", "x", None, None, Decimal(5)), (1, "A", "y", None, None, None),
                (2, None, "x", None, None, Decimal(1))],
        rider=[(1, "A", 1, "b", Decimal(10), None), (1, "A", 1, "a", Decimal(20), None), (1, "A", 1, "a", Decimal(20), None),
               (1, "A", 0, "a", Decimal(1), None), (1, "A", None, "a", None, None), (1, "A", 2, "a", None, None),
               (2, None, 1, "a", Decimal(7), None), (9, "A", 0, "a", Decimal(8), None)],
        bank=[(1, "A", "b", None, None, None), (1, "A", None, "1", None, None)],
    )
    amounts = {"policy": "sum_assured", "rider": "rider_sum_assured"}
    found = {(r.table_name, r.fate): (r.rows, r.amount) for r in controls.control_totals(source, SPEC, amounts).collect()}
    assert found == {
        ("policy", "stored"): (2, 6), ("policy", "repeat"): (1, 5), ("policy", "superseded"): (1, None),
        ("rider", "stored"): (2, 20), ("rider", "repeat"): (1, 20), ("rider", "superseded"): (1, 10),
        ("rider", "absent_tail"): (2, 1), ("rider", "orphan"): (2, 15),
        ("bank", "stored"): (1, None), ("bank", "superseded"): (1, None),
    }


def test_summary_tells_null_groups_from_subtotals(spark):
    source = tables(spark, policy=[(1, None, None, None, None, Decimal(5)), (2, None, "x", None, None, None)],
                    rider=[(2, None, 1, "a", Decimal(3), None)])
    found = controls.book_summary(nest.fold_tables_by_key(source, SPEC))
    rows = {(r.level, r.policyType): (r.documents, r.sumAssured, r.riders, r.riderPremium) for r in found.collect()}
    assert rows == {
        (3, None): (1, 5, 0, None), (3, "x"): (1, None, 0, None), (2, None): (1, 5, 0, None), (2, "x"): (1, None, 0, None),
        (1, None): (2, 5, 0, None), (0, None): (2, 5, 0, None),
    }
    assert controls.book_summary(nest.fold_tables_by_key(source, SPEC).where(F.lit(False))).count() == 0
