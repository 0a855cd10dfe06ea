"""Sketch queries against exact answers computed by brute force."""

import pytest
from pyspark.sql import functions as F

from docfold.plans import jobs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_policies_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.owning_location: r.distinct_policies for r in jobs.approx_distinct_policies_by_location(spark, folder).collect()}
    policy = spark.read.parquet(f"{folder}/policy.parquet")
    exact = {r.owning_location: r.n for r in policy.groupBy("owning_location").agg(
        F.count_distinct("policy_no").alias("n")).collect()}
    assert set(got) == set(exact)
    for loc, n in exact.items():
        assert abs(got[loc] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_rank_within_one_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    values = sorted(r[0] for r in spark.read.parquet(f"{folder}/policy.parquet").where(
        "sum_assured IS NOT NULL").select("sum_assured").collect())
    n = len(values)
    for r in jobs.approx_sum_assured_quantiles(spark, folder).collect():
        assert r.value in values
        lo = values.index(r.value) + 1
        hi = n - values[::-1].index(r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_policies(spark, request, which):
    folder = request.getfixturevalue(which)
    rider = spark.read.parquet(f"{folder}/rider.parquet")
    n = rider.count()
    exact = {(r.policy_no, r.owning_location): r["count"] for r in rider.groupBy("policy_no", "owning_location").count().collect()}
    got = {(r.policy_no, r.owning_location): r for r in jobs.approx_heavy_policies(spark, folder).collect()}
    for key, rows in exact.items():
        if rows >= 0.01 * n:
            assert key in got
        if rows < 0.009 * n:
            assert key not in got
    for key, r in got.items():
        assert abs(r.rows_estimate - exact[key]) <= 0.01 * exact[key]
        assert abs(r.share - r.rows_estimate / n) < 1e-12
