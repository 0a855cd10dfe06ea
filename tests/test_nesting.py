"""Nesting edge cases in both document modes, and the laws tying the two build paths."""

from pyspark.sql import functions as F

from docfold.operators import nest
from docfold.spec import POLICY_SPEC as S
from tests.fixtures import edge_tables
from tests.helpers import assert_same_multiset


def _doc(df, no, loc):
    cond = (F.col("policyNo") == no) & F.col("owningLocation").eqNullSafe(loc)
    return df.where(cond).collect()


def test_flat_extract_counts(spark):
    t = edge_tables(spark)
    assert nest.flat_extract(t, S).count() == 20
    assert nest.flat_extract(t, S, with_holder=True).count() == 21


def test_by_value_documents(spark):
    docs = nest.fold_tables_by_value(edge_tables(spark), S)
    assert docs.count() == 10
    (empty,) = _doc(docs, 1, "BLR")
    assert [r.asDict() for r in empty.nomineeDetails] == [
        {"nomineeName": None, "relationship": None, "nomineeAge": None, "keyTail": None}]
    assert empty.neftDetails.asDict() == {"bankName": None, "accountNumber": None, "ifscCode": None,
                                          "accountHolderName": None}
    (tails,) = _doc(docs, 3, "MUM")
    assert [e.keyTail for e in tails.nomineeDetails] == [None, -1, 0, 1]
    (two,) = _doc(docs, 2, "DEL")
    assert [e.nomineeName for e in two.nomineeDetails] == ["A", "B"]
    assert len(_doc(docs, 5, "BLR")) == 2
    (twice,) = _doc(docs, 4, "CHN")
    assert len(twice.nomineeDetails) == 1
    (null_key,) = _doc(docs, 7, None)
    assert null_key.nomineeDetails[0].nomineeName is None
    assert _doc(docs, 99, "CHN") == []


def test_by_key_documents(spark):
    docs = nest.fold_tables_by_key(edge_tables(spark), S)
    assert docs.count() == 9
    (empty,) = _doc(docs, 1, "BLR")
    assert empty.nomineeDetails == [] and empty.riderDetails == []
    assert empty.annuityDetails.asDict() == {"annuityFrequency": None, "annuityType": None, "annuityAmount": None}
    (two,) = _doc(docs, 2, "DEL")
    assert [e.nomineeName for e in two.nomineeDetails] == ["A"]
    (tails,) = _doc(docs, 3, "MUM")
    assert [e.keyTail for e in tails.nomineeDetails] == [-1, 1]
    (bank,) = _doc(docs, 5, "BLR")
    assert bank.neftDetails.bankName == "Alpha Bank"
    (null_key,) = _doc(docs, 7, None)
    assert null_key.nomineeDetails == []
    (full,) = _doc(docs, 1, "CHN")
    assert [r.riderKeyTail for r in full.riderDetails] == [1, 2, 3]
    assert str(full.riderDetails[0].riderSumAssured) == "1.50"
    assert str(full.issueDate) == "2020-02-29 00:00:00"
    assert dict(docs.dtypes)["issueDate"] == "timestamp_ntz"


def test_tables_equal_flat_in_both_modes(spark):
    t = edge_tables(spark)
    flat5 = nest.flat_extract(t, S)
    flat6 = nest.flat_extract(t, S, with_holder=True)
    assert_same_multiset(nest.fold_tables_by_value(t, S), nest.nest_by_value(flat5, S))
    assert_same_multiset(nest.fold_tables_by_key(t, S), nest.nest_by_key(flat6, S))


def test_split_hot_keys_equals_plain_join(spark, sf0001):
    from docfold.sources.tables import read_tables

    t = read_tables(spark, sf0001, ["policy", "nominee", "rider", "annuity", "bank"])
    plain = nest.flat_extract(t, S)
    split = nest.flat_extract(t, S, rows_per_task=20)
    assert_same_multiset(plain, split)


def test_input_order_and_partitions_do_not_matter(spark):
    t = edge_tables(spark)
    shuffled = {k: v.repartition(5).orderBy(F.rand(7)) for k, v in t.items()}
    assert_same_multiset(nest.fold_tables_by_key(t, S), nest.fold_tables_by_key(shuffled, S))
    flat = nest.flat_extract(t, S)
    doubled = flat.unionByName(flat).repartition(3)
    assert_same_multiset(nest.nest_by_value(flat, S), nest.nest_by_value(doubled, S))
