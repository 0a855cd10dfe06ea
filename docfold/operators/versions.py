"""Loads that keep every earlier version of a document.

A versioned target holds one row per version: the document's fields, the time
from which it holds and the time at which a later load replaced it.  A version
without an end is open; every key has at most one.  The open versions are the
documents that a plain keyed load would leave, and the target can be read as it
was after any load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.types import naive_timestamp
from docfold.operators.load import check_unique_keys

FROM, TO = "validFrom", "validTo"


def _no_time() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def first_versions(docs: DataFrame) -> DataFrame:
    """Documents of a plain target as open versions that hold since ever."""
    return docs.withColumns({FROM: _no_time(), TO: _no_time()})


def as_of(versions: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The documents as they were at a time; by default the open versions."""
    time = naive_timestamp(at) if at else None
    begun = F.col(FROM).isNull() | (F.col(FROM) <= time) if at else F.lit(True)
    ended = F.col(TO) <= time if at else F.col(TO).isNotNull()
    return versions.where(begun & ~F.coalesce(ended, F.lit(False))).drop(FROM, TO)


def load_versions(
    versions: DataFrame, incoming: DataFrame, keys: Sequence[str], at: dt.datetime, incoming_keys: DataFrame | None = None
) -> DataFrame:
    """``versions`` after ``incoming`` (one document per key) was loaded at the time ``at``.

    A new key gets an open version.  Where a matched document differs in an
    incoming field (nulls equal, arrays element by element), its open version
    ends and a new one starts, which keeps the fields that only the target has.
    All other versions stay as they are; nothing is deleted.  Keys match with
    nulls equal.  Fails before anything is written if a key has two open
    versions.

    Closed versions and those without an incoming document are passed on
    without being joined, so a small load does not shuffle a long history.
    ``incoming_keys`` may give the incoming keys more cheaply.
    """
    keys = list(keys)
    is_open = F.col(TO).isNull()
    check_unique_keys(versions.where(is_open).select(*keys), keys)
    loaded = (incoming_keys if incoming_keys is not None else incoming).select(*keys).alias("k")

    def same_key(a: str, b: str) -> Column:
        return reduce(and_, [F.col(f"{a}.`{k}`").eqNullSafe(F.col(f"{b}.`{k}`")) for k in keys])

    current = versions.where(is_open).alias("t")
    untouched = current.join(loaded, same_key("t", "k"), "left_anti")
    touched = current.join(loaded, same_key("t", "k"), "left_semi").withColumn("_stored", F.lit(True)).alias("t")
    both = incoming.alias("i").join(touched, same_key("i", "t"), "left")
    kinds = {f.name: f.dataType for f in versions.schema}
    new = {c: F.col(f"i.`{c}`" if c in incoming.columns else f"t.`{c}`").cast(kinds[c]) for c in versions.columns}
    old = {c: F.col(f"t.`{c}`") for c in versions.columns}
    fields = [c for c in versions.columns if c in incoming.columns and c not in keys]

    def version(values: dict[str, Column], **times: Column) -> Column:
        return F.struct(*[c.alias(name) for name, c in (values | times).items()])

    same = F.struct(*[new[c].alias(c) for c in fields]).eqNullSafe(F.struct(*[old[c].alias(c) for c in fields]))
    start = version(new, **{FROM: naive_timestamp(at), TO: _no_time()})
    result = (
        F.when(F.col("t._stored").isNull(), F.array(start))
        .when(same, F.array(version(old)))
        .otherwise(F.array(version(old, **{TO: naive_timestamp(at)}), start))
    )
    changed = both.select(F.inline(result))
    return versions.where(~is_open).unionByName(untouched).unionByName(changed)
