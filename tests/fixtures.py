"""Small hand-made source tables covering the nesting edge cases.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

TS = dt.datetime(2026, 1, 1)
D1 = dt.date(2020, 2, 29)
D2 = dt.date(2040, 2, 29)

POLICY = "policy_no bigint, owning_location string, policy_type string, issue_date date, maturity_date date, sum_assured decimal(15,2), updated_at timestamp_ntz"
NOMINEE = "policy_no bigint, owning_location string, nominee_name string, relationship string, nominee_age bigint, key_tail bigint, updated_at timestamp_ntz"
RIDER = "policy_no bigint, owning_location string, key_tail bigint, rider_type string, rider_sum_assured decimal(15,2), rider_premium decimal(15,2), updated_at timestamp_ntz"
ANNUITY = "policy_no bigint, owning_location string, annuity_frequency string, annuity_type string, annuity_amount decimal(15,2), updated_at timestamp_ntz"
BANK = "policy_no bigint, owning_location string, bank_name string, account_number string, ifsc_code string, account_holder_name string, updated_at timestamp_ntz"
HOLDER = "policy_no bigint, owning_location string, customer_name string, gender string, age bigint, dob date, updated_at timestamp_ntz"


def _p(no, loc, amount="100.00"):
    return (no, loc, "Active", D1, D2, Decimal(amount), TS)


def _n(no, loc, name, tail, rel="Spouse", age=40):
    return (no, loc, name, rel, age, tail, TS)


def edge_tables(spark: SparkSession) -> dict:
    """Nine policies, one orphan nominee; see the test module for the expected documents."""
    policy = [
        _p(0, "CHN"), _p(1, "CHN"), _p(1, "BLR"), _p(2, "DEL"), _p(3, "MUM"),
        _p(4, "CHN"), _p(5, "BLR"), _p(6, "DEL"), _p(7, None),
    ]
    nominee = [
        _n(0, "CHN", "Asha", 1),
        _n(1, "CHN", "Ravi", 1), _n(1, "CHN", "Meena", 2),
        _n(2, "DEL", "B", 1), _n(2, "DEL", "A", 1),
        _n(3, "MUM", "T-null", None), _n(3, "MUM", "T-zero", 0), _n(3, "MUM", "T-neg", -1), _n(3, "MUM", "T-one", 1),
        _n(4, "CHN", "Twice", 1), _n(4, "CHN", "Twice", 1),
        _n(6, "DEL", "Solo", 1),
        _n(7, None, "NullKey", 1),
        _n(99, "CHN", "Orphan", 1),
    ]
    rider = [
        (1, "CHN", t, "Term Cover", Decimal("1.50"), Decimal("0.25"), TS) for t in (1, 2, 3)
    ]
    annuity = [(1, "CHN", "Monthly", "Fixed", Decimal("10.00"), TS)]
    bank = [
        (1, "CHN", "Bank One", "0001", "ABCD0123456", "Holder", TS),
        (5, "BLR", "Zeta Bank", "0009", "ZETA0000001", "Holder", TS),
        (5, "BLR", "Alpha Bank", "0002", "ALPH0000001", "Holder", TS),
    ]
    holder = [
        (6, "DEL", "First Holder", "F", 30, D1, TS),
        (6, "DEL", "Second Holder", "M", 31, D1, TS),
    ]
    return {
        "policy": spark.createDataFrame(policy, POLICY),
        "nominee": spark.createDataFrame(nominee, NOMINEE),
        "rider": spark.createDataFrame(rider, RIDER),
        "annuity": spark.createDataFrame(annuity, ANNUITY),
        "bank": spark.createDataFrame(bank, BANK),
        "holder": spark.createDataFrame(holder, HOLDER),
    }
