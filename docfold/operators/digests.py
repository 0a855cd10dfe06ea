"""Digests of each key's source rows, to tell which documents a reload has to build again.

A key's digest is 128 bits made of a part for every source table: the number of
its rows that count in a by-key document and a sum of their hashes.  It does not depend on
the order of rows, nor on columns that no document holds, such as the time of
the last change.  Its size is fixed, so a key with any number of rows is
reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.operators.nest import role_union
from docfold.spec import DocumentSpec

LOW = (1 << 32) - 1


def _digest(rows: DataFrame, role: str) -> Column:
    """The number of ``role``'s structs and the sum of their hashes, in halves that a long always holds."""
    # A hash passes over nulls, so it also takes in which fields are null.
    nulls = [F.col(f"{role}.{field}").isNull() for field in rows.schema[role].dataType.names]
    value = F.when(F.col(role).isNotNull(), F.xxhash64(role, *nulls))
    halves = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(LOW))
    return F.struct(F.count(role).alias("rows"), *[F.coalesce(F.sum(h), F.lit(0)).alias(n) for h, n in zip(halves, ("high", "low"))])


def source_digests(tables: Mapping[str, DataFrame], spec: DocumentSpec) -> DataFrame:
    """One row per key with a parent row (nulls equal): the key and both halves of its digest."""
    rows = role_union(tables, spec, "key")
    roles = {spec.parent: "_h"} | {e.table: f"_e_{e.table}" for e in spec.embeds} | {a.table: f"_a_{a.table}" for a in spec.arrays}
    found = rows.groupBy(*spec.source_keys).agg(*[_digest(rows, role).alias(table) for table, role in roles.items()])
    parts = [F.col(f"`{table}`") for table in roles]
    halves = F.xxhash64(*parts).alias("digest_a"), F.xxhash64(F.lit(1), *parts).alias("digest_b")
    return found.where(F.col(f"`{spec.parent}`.rows") > 0).select(*spec.source_keys, *halves)


def changed_keys(now: DataFrame, before: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Keys of ``now`` that ``before`` lacks or has with another digest."""
    same = F.lit(True)
    for c in now.columns:
        same = same & F.col(f"n.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))
    return now.alias("n").join(before.alias("b"), same, "left_anti").select(*spec.source_keys)
