"""Laws checked on random small tables (values made up by the generator below)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docfold.operators import load as L
from docfold.operators import nest
from docfold.spec import POLICY_SPEC as S
from tests.fixtures import ANNUITY, BANK, HOLDER, NOMINEE, POLICY, RIDER
from tests.helpers import assert_same_multiset

TS = dt.datetime(2026, 1, 1)
NOS = st.sampled_from([1, 2, 3])
LOCS = st.sampled_from(["KTL", " KTL", "ktl", None])
TAILS = st.sampled_from([None, 0, -1, 1, 2])
TEXT = st.sampled_from([None, "A", "b", " c "])
MONEY = st.sampled_from([None, Decimal("0.00"), Decimal("1.50"), Decimal("2.00")])
DATE = st.sampled_from([None, dt.date(2024, 2, 29), dt.date(1969, 12, 31)])

policies = st.lists(st.tuples(NOS, LOCS, TEXT, DATE, DATE, MONEY, st.just(TS)), min_size=1, max_size=6)
nominees = st.lists(st.tuples(NOS, LOCS, TEXT, TEXT, st.sampled_from([None, 30, 150]), TAILS, st.just(TS)), max_size=8)
riders = st.lists(st.tuples(NOS, LOCS, TAILS, TEXT, MONEY, MONEY, st.just(TS)), max_size=8)
annuities = st.lists(st.tuples(NOS, LOCS, TEXT, TEXT, MONEY, st.just(TS)), max_size=4)
banks = st.lists(st.tuples(NOS, LOCS, TEXT, TEXT, TEXT, TEXT, st.just(TS)), max_size=4)
holders = st.lists(st.tuples(NOS, LOCS, TEXT, TEXT, st.just(40), st.just(None), st.just(TS)), max_size=4)


def _tables(spark, p, n, r, a, b, h):
    return {
        "policy": spark.createDataFrame(p, POLICY), "nominee": spark.createDataFrame(n, NOMINEE),
        "rider": spark.createDataFrame(r, RIDER), "annuity": spark.createDataFrame(a, ANNUITY),
        "bank": spark.createDataFrame(b, BANK), "holder": spark.createDataFrame(h, HOLDER),
    }


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(p=policies, n=nominees, r=riders, a=annuities, b=banks, h=holders)
def test_table_fold_equals_nesting_of_the_flat_join(spark, p, n, r, a, b, h):
    t = _tables(spark, p, n, r, a, b, h)
    assert_same_multiset(nest.fold_tables_by_value(t, S), nest.nest_by_value(nest.flat_extract(t, S), S))
    six = nest.flat_extract(t, S, with_holder=True, rows_per_task=1)
    assert_same_multiset(nest.fold_tables_by_key(t, S), nest.nest_by_key(six, S))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(p=policies, n=nominees, r=riders)
def test_merging_twice_equals_merging_once(spark, p, n, r):
    t = _tables(spark, p, n, r, [], [], [])
    docs = nest.fold_tables_by_key(t, S)
    target = docs.limit(0).withColumn("remarks", F.lit(None).cast("string"))
    once = L.upsert(target, docs, S.doc_keys)
    twice = L.upsert(once, docs, S.doc_keys)
    assert_same_multiset(once, twice)
    outcomes = {r.outcome for r in L.merge_with_outcome(once, docs, S.doc_keys).collect()}
    assert outcomes <= {"unchanged"}
