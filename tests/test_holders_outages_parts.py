"""Hand-worked cases (people, accounts and log lines are made up for the tests)."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from docfold.functions.masking import masked
from docfold.operators import holders, logs
from docfold.operators.parts import assembled_parts, in_parts

POLICY = "policy_no long, owning_location string, policy_type string, issue_date date, maturity_date date, sum_assured decimal(15,2)"
HOLDER = "policy_no long, owning_location string, customer_name string, dob date"
DAY = dt.date(1970, 5, 1)


def test_joint_holders_accents_and_unknown_people(spark):
    policy = spark.createDataFrame([
        (1, "CHN", "Active", None, None, Decimal(100)), (1, "CHN", "Lapsed", None, None, Decimal(900)),  # the least row counts
        (2, "CHN", None, None, None, None), (3, None, "Active", None, None, Decimal(5)),
    ], POLICY)
    holder = spark.createDataFrame([
        (1, "CHN", " Ana  María ", DAY), (1, "CHN", "ana maría", DAY), (2, "CHN", "ANA MARÍA", DAY),
        (1, "CHN", "Ana Maria", DAY),  # another person: no accent
        (2, "CHN", "Ben", DAY), (2, "CHN", "Ben", dt.date(1999, 1, 1)),
        (1, "CHN", "   ", DAY), (1, "CHN", None, DAY), (1, "CHN", "Cy", None),  # quarantine
        (3, None, "Dee", DAY), (9, "CHN", "Eve", DAY),  # no policy matches
    ], HOLDER)
    matched = holders.matched_holders(holder, policy)
    found = {(r.customerName, r.dob.year): r for r in holders.holder_documents(matched).collect()}
    assert set(found) == {("ANA MARÍA", 1970), ("Ana Maria", 1970), ("Ben", 1970), ("Ben", 1999)}
    first = found["ANA MARÍA", 1970]
    assert [(p.policyNo, p.policyType) for p in first.policies] == [(1, "Active"), (2, None)]
    assert first.totalSumAssured == 100 and found["Ben", 1999].totalSumAssured is None
    assert matched.where(~holders.is_identified()).count() == 3


def lines(spark, rows):
    text = {"ok": "Batch 1: Inserted=2, Updated=1", "bad": "DocumentStore error: Timeout", "none": "No data to load"}
    return logs.parsed_unique(spark.createDataFrame(
        [(f, f"{ts} | INFO | load | {text[kind]}") for f, ts, kind in rows], "log_file string, line string"))


def test_runs_and_outages_go_on_over_midnight(spark):
    runs = logs.load_runs(lines(spark, [
        ("a", "2026-01-01 10:00:00,000", "ok"),
        ("a", "2026-01-01 23:59:30,000", "ok"), ("a", "2026-01-02 00:00:30,000", "bad"),  # one run: 60 s apart
        ("a", "2026-01-02 12:00:00,000", "none"),
        ("a", "2026-01-03 00:00:00,000", "bad"), ("a", "2026-01-03 09:00:00,500", "ok"),
        ("a", "2026-01-04 00:00:00,000", "bad"), ("b", "2026-01-05 00:00:00,000", "ok"),
    ]))
    assert runs.where("log_file = 'a'").count() == 6
    found = sorted(map(tuple, logs.outages(runs).collect()))
    start, end = dt.datetime(2026, 1, 1, 23, 59, 30), dt.datetime(2026, 1, 3, 9, 0, 0, 500_000)
    assert found == [
        ("a", start, 2, 2, end, int((end - start).total_seconds())),
        ("a", dt.datetime(2026, 1, 4), 1, 1, None, None),
    ]


def test_parts_are_bounded_and_join_to_the_document(spark):
    schema = "k long, a array<struct<name:string>>, b array<struct<n:int>>, note string"
    docs = spark.createDataFrame([(1, [("x" * 72,)] * 3, [(i,) for i in range(5)], "n"), (None, [], [], None)], schema)
    rows = sorted(in_parts(docs, ["k"], ["a", "b"], 400).where("k = 1").collect(), key=lambda r: r.part)
    # Sizes 200, 200, 200, 128, ...: the third name starts at 400, the second number at 728.
    assert [(r.part, len(r.a), [x.n for x in r.b], r.note) for r in rows] == [(0, 2, [], "n"), (1, 1, [0, 1], None), (2, 0, [2, 3, 4], None)]
    assert [tuple(r) for r in in_parts(docs, ["k"], ["a", "b"], 400).where("k IS NULL").collect()] == [(None, 0, [], [], None)]


def test_a_large_document_is_counted_over_many_ranges(spark):
    elements = spark.range(3000).selectExpr("id % 3 = 0 AS few", "id AS at", "struct(id AS n) AS element")
    rows = elements.selectExpr("IF(few AND at < 30, at, NULL) AS k", "at", "element")  # nearly all belong to the null key
    heads = rows.select("k").distinct().withColumn("note", F.lit("n"))
    found = assembled_parts(heads, {"a": rows}, ["k"], 1280).where("k IS NULL").orderBy("part").collect()
    expected = [i for i in range(3000) if i % 3 or i >= 30]
    assert [x.n for r in found for x in r.a] == expected
    assert [len(r.a) for r in found] == [10] * 299 and [r.note for r in found] == ["n"] + [None] * 298


def test_equal_texts_get_equal_pseudonyms(spark):
    docs = spark.createDataFrame([([("Ann", 1), (None, 2)], ("Ann", ""), "call Ann")],
                                 "people array<struct<name:string,age:int>>, account struct<holder:string,number:string>, note string")
    r = masked(docs, {"people": ["name"], "account": ["holder", "number"]}, "s", blank=["note"]).first()
    ann, empty = (hashlib.sha256(x.encode()).hexdigest() for x in ("sAnn", "s"))
    assert r.people == [(ann, 1), (None, 2)] and r.account == (ann, empty) and r.note is None
