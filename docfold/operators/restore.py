"""Source tables rebuilt from stored documents, to roll a migration back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions.types import naive_timestamp
from docfold.spec import Column, DocumentSpec


def _source_values(docs: DataFrame, fields: Sequence[Column], inside: str | None = None) -> list[SparkColumn]:
    """Document fields under their source names; the midnight timestamps of documents are dates again."""
    found = []
    for c in fields:
        value = F.col(f"{inside}.`{c.key_name}`" if inside else f"`{c.key_name}`")
        is_time = not inside and isinstance(docs.schema[c.key_name].dataType, (T.TimestampType, T.TimestampNTZType))
        found.append((value.cast("date") if is_time else value).alias(c.source))
    return found


def restored_tables(docs: DataFrame, spec: DocumentSpec, updated_at: dt.datetime) -> dict[str, DataFrame]:
    """The parent table and all child tables of by-key documents, with the columns of the source tables.

    The parent has one row per document, a repeated child one per array
    element, and an embedded child one per document in which any of its
    fields has a value.  Folding the tables by key gives the documents again,
    but for target-only fields and for what no source row can hold: elements
    without a tail or with a tail used twice, and children of a document whose
    key has a null.
    """
    keys = [F.col(f"`{c.flat}`").alias(c.source) for c in spec.key]
    time = naive_timestamp(updated_at).alias("updated_at")
    tables = {spec.parent: docs.select(*keys, *_source_values(docs, spec.header), time)}
    for child in spec.arrays:
        rows = docs.select(*[f"`{c.flat}`" for c in spec.key], F.explode(f"`{child.name}`").alias("_child"))
        tables[child.table] = rows.select(*keys, *_source_values(rows, child.fields, "_child"), time)
    for child in spec.embeds:
        present = F.coalesce(*[F.col(f"`{child.name}`.`{c.key_name}`").cast("string") for c in child.fields]).isNotNull()
        tables[child.table] = docs.where(present).select(*keys, *_source_values(docs, child.fields, f"`{child.name}`"), time)
    return tables
