"""A key holding a third of a child table is split over tasks, with exact results (rows made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from docfold.operators import nest
from docfold.operators.join import heavy_keys, left_join_chain
from docfold.spec import POLICY_SPEC as S
from tests.fixtures import ANNUITY, BANK, NOMINEE, POLICY
from tests.helpers import assert_same_multiset

TS = dt.datetime(2026, 1, 1)


def _skewed(spark):
    policy = spark.createDataFrame(
        [(n, "HOT" if n == 0 else "CLD", "Active", None, None, Decimal("1.00"), TS) for n in range(200)], POLICY)
    nominee = spark.createDataFrame(
        [(0, "HOT", f"N{i}", "Spouse", 40, i, TS) for i in (1, 2, 3)]
        + [(n, "CLD", "Solo", "Son", 20, 1, TS) for n in range(1, 200)], NOMINEE)
    riders = spark.range(0, 6000).select(
        F.when(F.col("id") < 2000, F.lit(0)).otherwise(F.col("id") % 199 + 1).cast("bigint").alias("policy_no"),
        F.when(F.col("id") < 2000, F.lit("HOT")).otherwise(F.lit("CLD")).alias("owning_location"),
        F.col("id").alias("key_tail"),
        F.lit("Term").alias("rider_type"),
        (F.col("id") % 7).cast("decimal(15,2)").alias("rider_sum_assured"),
        F.lit(Decimal("1.00")).cast("decimal(15,2)").alias("rider_premium"),
        F.lit(TS).cast("timestamp_ntz").alias("updated_at"),
    )
    return {
        "policy": policy, "nominee": nominee, "rider": riders,
        "annuity": spark.createDataFrame([], ANNUITY), "bank": spark.createDataFrame([], BANK),
    }


def test_key_over_the_budget_is_heavy_whatever_its_share(spark):
    t, keys = _skewed(spark), ["policy_no", "owning_location"]
    (found,) = heavy_keys(t["policy"], [t["nominee"], t["rider"]], keys, 1500).collect()
    # 3 nominees x 2,000 riders: four parts, all cut from the riders
    assert found == (0, "HOT", (3, 1, 1), (2000, 4, 1))
    assert heavy_keys(t["policy"], [t["nominee"], t["rider"]], keys, 19).count() == 200


def test_equal_rows_and_heavy_left_sides_are_spread(spark):
    parent = spark.createDataFrame([(1, "p"), (2, "q"), (None, "r")], "k int, name string")
    many = spark.range(900).select(F.lit(1).alias("k"), F.lit("same").alias("many"))
    few = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, few string")
    none = spark.createDataFrame([], "k int, none string")
    joined = left_join_chain(parent, [many, none, few], ["k"], 100)
    plain = parent.join(many, "k", "left").join(none, "k", "left").join(few, "k", "left")
    assert_same_multiset(joined, plain)
    parts = {r.k: r for r in heavy_keys(parent, [many, none, few], ["k"], 100).collect()}
    assert parts.keys() == {1}
    assert (parts[1].child0.buckets, parts[1].child2.buckets, parts[1].child2.slices) == (9, 2, 9)


def test_split_join_is_exact_and_spread(spark):
    t = _skewed(spark)
    # Large tables: nothing is broadcast and partitions are not merged.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        split = nest.flat_extract(t, S, rows_per_task=1500)
        plain = nest.flat_extract(t, S)
        assert split.count() == 3 * 2000 + 4000
        assert_same_multiset(split, plain)
        tasks = split.where("owningLocation = 'HOT'").select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
