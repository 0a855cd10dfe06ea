"""Row ordering helpers.

The library fixes one total order wherever the source leaves "first" open:
ascending, nulls first, column by column.  Spark orders structs field by
field with nulls first, so the least row under such an order is simply the
``min`` of a struct of the ordering columns, and a sorted array of structs
is ``array_sort`` of those structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_columns(names: Sequence[str]) -> list[Column]:
    """Sort expressions: each column ascending, nulls first."""
    return [F.col(f"`{n}`").asc_nulls_first() for n in names]


def least_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the least by ``order`` (default: all other columns in order).

    Keys group with nulls equal.  The result keeps the input's columns and
    order.  Rows are compared as one struct, so values of one output row
    always come from one input row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    tail = [c for c in rest if c not in order]
    packed = F.struct(*[F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(f"`{c}`").alias(f"r{i}") for i, c in enumerate(tail)])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_least"))
    out = {**{c: F.col(f"_least.o{i}") for i, c in enumerate(order)},
           **{c: F.col(f"_least.r{i}") for i, c in enumerate(tail)}}
    return picked.select(*[F.col(f"`{c}`") if c in keys else out[c].alias(c) for c in df.columns])


def first_per_leading_field(arr: Column | str, field: str) -> Column:
    """Of a sorted array of structs, keep the first element of each run of equal ``field``.

    Applied to an array sorted by ``field`` first, this keeps, per distinct
    value of ``field``, the least element under the array's sort order.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.filter(a, lambda x, i: F.coalesce(x[field] != F.get(a, i - 1)[field], F.lit(True)))
