"""One document per policy holder, with all policies that person holds.

The policy documents leave holders out.  Here people are the roots: holder
rows are one person when their date of birth and their name agree, apart from
upper and lower case and extra spaces.  Joint holders each get the policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.ordering import least_row_per_key

KEYS = ["policy_no", "owning_location"]
HEADER = ["policy_type", "issue_date", "maturity_date", "sum_assured"]


def matched_holders(holder: DataFrame, policy: DataFrame) -> DataFrame:
    """Holder rows whose policy exists, with ``name`` cleaned and the policy's type and sum."""
    header = least_row_per_key(policy.select(*KEYS, *HEADER), KEYS, HEADER).select(*KEYS, "policy_type", "sum_assured")
    name = F.trim(F.regexp_replace("customer_name", " +", " "))
    return holder.select(*KEYS, "customer_name", name.alias("name"), "dob").join(header, KEYS)


def is_identified(name: str = "name", dob: str = "dob"):
    """Whether a row says who the holder is."""
    return (F.coalesce(F.col(name), F.lit("")) != "") & F.col(dob).isNotNull()


def holder_documents(matched: DataFrame) -> DataFrame:
    """Documents of the identified rows of ``matched``: customerName, dob, policies and totalSumAssured.

    The name is the person's least cleaned spelling.  Rows are first reduced
    to one per person and policy, so repeated rows cost no memory.
    """
    person = [F.lower("name").alias("person"), F.col("dob")]
    held = matched.where(is_identified()).groupBy(*person, *KEYS).agg(
        F.min("name").alias("name"), F.first("policy_type").alias("policy_type"), F.first("sum_assured").alias("sum_assured")
    )
    policy = F.struct(
        F.col("policy_no").alias("policyNo"), F.col("owning_location").alias("owningLocation"),
        F.col("policy_type").alias("policyType"), F.col("sum_assured").alias("sumAssured"),
    )
    return held.groupBy("person", "dob").agg(
        F.min("name").alias("customerName"),
        F.array_sort(F.collect_list(policy)).alias("policies"),
        F.sum("sum_assured").cast("decimal(25,2)").alias("totalSumAssured"),
    ).select("customerName", F.col("dob").cast("timestamp_ntz").alias("dob"), "policies", "totalSumAssured")
