"""Date and decimal normalisation and the typed JSON export."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions.json import typed_json
from docfold.functions.types import decimal_to_decimal128, normalize_types


def test_dates_become_midnight_whatever_the_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 13, 5), Decimal("1.50"), None)],
        "d date, t timestamp_ntz, m decimal(15,2), n date",
    ).withColumn("s", F.struct(F.col("d").alias("inner")))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        out = normalize_types(df)
        row = out.collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.datetime(2024, 2, 29) and row.t == dt.datetime(2024, 2, 29, 13, 5)
    assert str(row.m) == "1.50" and row.n is None
    assert out.schema["s"].dataType["inner"].dataType == T.DateType()
    assert normalize_types(out).schema == out.schema


def test_decimal128_guard(spark):
    wide = T.DecimalType(38, 0)
    ok = spark.createDataFrame([(Decimal("9" * 34),)], T.StructType([T.StructField("x", wide)]))
    assert ok.select(decimal_to_decimal128("x", wide)).collect()[0][0] == Decimal("9" * 34)
    bad = spark.createDataFrame([(Decimal("9" * 35),)], T.StructType([T.StructField("x", wide)]))
    with pytest.raises(Exception):
        bad.select(decimal_to_decimal128("x", wide)).collect()


def test_typed_json(spark):
    df = spark.createDataFrame(
        [(1, "Ünïcode ", Decimal("1.50"), dt.datetime(2024, 2, 29), None, [(Decimal("2.00"), None)])],
        "k bigint, s string, m decimal(15,2), t timestamp_ntz, n string, a array<struct<x: decimal(15,2), y: string>>",
    )
    doc = json.loads(df.select(typed_json(df).alias("j")).collect()[0].j)
    assert doc == {"k": 1, "s": "Ünïcode ", "m": {"$numberDecimal": "1.50"},
                   "t": {"$date": "2024-02-29T00:00:00.000Z"}, "n": None,
                   "a": [{"x": {"$numberDecimal": "2.00"}, "y": None}]}


def test_export_of_stored_documents(spark, sf0001):
    from docfold.plans import jobs

    out = jobs.export_documents_json(spark, sf0001)
    stored = {(r.policyNo, r.owningLocation): r for r in spark.read.parquet(f"{sf0001}/policy_master.parquet").collect()}
    rows = out.collect()
    assert len(rows) == len(stored)
    for r in rows:
        doc = json.loads(r.doc)
        src = stored[(r.policyNo, r.owningLocation)]
        assert list(doc) == list(src.asDict())
        assert doc["policyNo"] == src.policyNo and doc["owningLocation"] == src.owningLocation
        if src.sumAssured is None:
            assert doc["sumAssured"] is None
        else:
            assert doc["sumAssured"] == {"$numberDecimal": f"{src.sumAssured:.2f}"}
        if src.issueDate is not None:
            assert doc["issueDate"] == {"$date": src.issueDate.strftime("%Y-%m-%dT%H:%M:%S.") +
                                        f"{src.issueDate.microsecond // 1000:03d}Z"}
        assert len(doc["riderDetails"]) == len(src.riderDetails)
        for e, s in zip(doc["riderDetails"], src.riderDetails):
            assert e["riderKeyTail"] == s.riderKeyTail
            assert e["riderPremium"] == (None if s.riderPremium is None else {"$numberDecimal": f"{s.riderPremium:.2f}"})
        assert set(doc["neftDetails"]) == {"bankName", "accountNumber", "ifscCode", "accountHolderName"}


def test_literals_keep_wall_clock_in_any_zone(spark, sf0001):
    from docfold.plans import jobs

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = jobs.load_audit_table(spark, sf0001).collect()
        assert {r.ts for r in rows} == {dt.datetime(2026, 12, 31)}
        docs = jobs.nest_tables_by_key(spark, sf0001).where("issueDate IS NOT NULL").limit(5).collect()
        assert all(r.issueDate.hour == 0 and r.issueDate.minute == 0 for r in docs)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
