"""Nesting: flat rows or separate child tables into documents.

Two families of operators build the same documents:

* from the **flat extract** (the left join of the parent to its children,
  see :func:`flat_extract`) - the shape a relational extract lands in;
* from the **separate tables** - the rewrite used for scale.  The flat
  extract is a per-key cross product of the children (n nominees x r
  riders rows), which the nesting then collapses again.  Built from the
  separate tables, every table is reduced to one aggregate buffer per key
  and the documents come out of a *single* shuffle: all tables are
  projected to (key, one struct column per role), unioned, and grouped by
  key once.  A heavy key costs one partial buffer per map task, not a
  cross product.

Both families give identical documents (the tests check the laws).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.ordering import first_per_leading_field, least_row_per_key
from docfold.functions.types import normalize_types
from docfold.operators.join import ROWS_PER_TASK, key_counts, left_join_chain, replicate_by_count
from docfold.spec import HOLDER_TABLE, Column, DocumentSpec, Embedded, Repeated


def _q(name: str) -> SparkColumn:
    return F.col(f"`{name}`")


def _packed(cols: Sequence[Column], attr: str = "source") -> SparkColumn:
    """A struct of ``cols`` (taken by their ``attr`` name) with positional field names."""
    return F.struct(*[_q(getattr(c, attr)).alias(f"s{i}") for i, c in enumerate(cols)])


def _keys_present(keys: Sequence[str]) -> SparkColumn:
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    return cond


# ---------------------------------------------------------------------------
# Projections and filters
# ---------------------------------------------------------------------------


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns, renamed, in mapping order."""
    return df.select(*[_q(src).alias(dst) for src, dst in mapping.items()])


def tail_present(tail: SparkColumn | str) -> SparkColumn:
    """A child counts as present when its tail is neither null nor zero (negatives pass)."""
    t = _q(tail) if isinstance(tail, str) else tail
    return t.isNotNull() & (t != 0)


def child_present_filter(child: DataFrame, tail: str = "key_tail") -> DataFrame:
    """Child rows whose tail counts as present; other columns unchanged."""
    return child.where(tail_present(tail))


def embed_struct(child: DataFrame, spec: DocumentSpec, embed: str) -> DataFrame:
    """Each child row's embedded columns folded into one never-null struct."""
    e = spec.embed(embed)
    return child.select(
        *[_q(k) for k in spec.source_keys],
        F.struct(*[_q(c.source).alias(c.flat) for c in e.fields]).alias(e.name),
    )


# ---------------------------------------------------------------------------
# Flat extract (joins)
# ---------------------------------------------------------------------------


def _child_flat(tables: Mapping[str, DataFrame], spec: DocumentSpec, table: str) -> DataFrame:
    child = spec.child(table)
    return tables[table].select(
        *[_q(k) for k in spec.source_keys],
        *[_q(c.source).alias(c.flat) for c in child.fields],
    )


def flat_extract(
    tables: Mapping[str, DataFrame],
    spec: DocumentSpec,
    *,
    with_holder: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The left join of the parent to every child on the key, as flat renamed columns.

    Each parent row yields the product over the children of
    ``max(1, matching rows)``; a null key part matches nothing; orphan
    children vanish.  With ``with_holder`` the holder table multiplies the
    rows by ``max(1, holders)`` without adding a column; it is reduced to
    one count per key first.  Children join one by one
    (:func:`~docfold.operators.join.left_join_chain`): the bulk of the keys
    in one co-partitioned chain, keys of over ``rows_per_task`` joined rows
    dealt out over tasks; the widest child (riders in the policy collection)
    is joined last so that its fan-out feeds no further join.
    """
    keys = spec.source_keys
    parent = tables[spec.parent].select(*[_q(c.source) for c in (*spec.key, *spec.header)])
    if with_holder:
        parent = replicate_by_count(parent, keys, key_counts(tables[HOLDER_TABLE], keys))
    order = [*(e.table for e in spec.embeds), *(a.table for a in spec.arrays)]
    out = left_join_chain(parent, [_child_flat(tables, spec, t) for t in order], keys, rows_per_task)
    head = {c.flat: c.source for c in (*spec.key, *spec.header)}
    return out.select(
        *[_q(head[c.flat]).alias(c.flat) if c.flat in head else _q(c.flat) for c in spec.flat_columns()]
    )


# ---------------------------------------------------------------------------
# From the flat extract
# ---------------------------------------------------------------------------


def group_by_attributes(flat: DataFrame, spec: DocumentSpec) -> DataFrame:
    """One row per distinct key/header/embedded tuple (nulls equal), with its row count."""
    attrs = [c.flat for c in spec.attribute_columns()]
    return flat.groupBy(*attrs).agg(F.count(F.lit(1)).alias("flat_rows"))


def _value_element(arr: Repeated, source: str) -> SparkColumn:
    return F.struct(*[_q(getattr(c, source)).alias(f"s{i}") for i, c in enumerate(arr.sort_fields)])


def _render_elements(sorted_col: SparkColumn, arr: Repeated, mode: str) -> SparkColumn:
    """Turn sort-ordered packed elements into output structs in output field order."""
    pos = {c: i for i, c in enumerate(arr.sort_fields)}

    def build(x):
        return F.struct(
            *[x[f"s{pos[c]}"].alias(c.value_name if mode == "value" else c.key_name) for c in arr.fields]
        )

    return F.transform(sorted_col, build)


def collect_by_value(flat: DataFrame, spec: DocumentSpec, array: str) -> DataFrame:
    """Per attribute tuple, the sorted set of distinct child structs of one array."""
    arr = next(a for a in spec.arrays if a.name == array)
    attrs = [c.flat for c in spec.attribute_columns()]
    grouped = flat.groupBy(*attrs).agg(F.collect_set(_value_element(arr, "flat")).alias("_set"))
    return grouped.select(*[_q(a) for a in attrs], _render_elements(F.array_sort("_set"), arr, "value").alias(arr.name))


def nest_by_value(flat: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Flat rows to by-value documents: one per distinct attribute tuple.

    Arrays hold the distinct child structs of the tuple's rows (an all-null
    element when a row carries no child), sorted by tail then the other
    fields, ascending, nulls first.  Embedded structs are never null.
    """
    attrs = [c.flat for c in spec.attribute_columns()]
    grouped = flat.groupBy(*attrs).agg(
        *[F.collect_set(_value_element(a, "flat")).alias(f"_set{i}") for i, a in enumerate(spec.arrays)]
    )
    sorted_ = grouped.select(
        *[_q(a) for a in attrs], *[F.array_sort(f"_set{i}").alias(f"_set{i}") for i in range(len(spec.arrays))]
    )
    return sorted_.select(*_value_document_columns(spec, {
        **{a.name: _render_elements(F.col(f"_set{i}"), a, "value") for i, a in enumerate(spec.arrays)},
        **{e.name: F.struct(*[_q(c.flat).alias(c.value_name) for c in e.fields]) for e in spec.embeds},
    }))


def _value_document_columns(spec: DocumentSpec, parts: Mapping[str, SparkColumn]) -> list[SparkColumn]:
    return [
        *[_q(c.flat) for c in (*spec.key, *spec.header)],
        *[parts[a.name].alias(a.name) for a in spec.arrays],
        *[parts[name].alias(name) for name in spec.value_embed_order],
    ]


def _key_document_columns(spec: DocumentSpec, parts: Mapping[str, SparkColumn]) -> list[SparkColumn]:
    return [
        *[_q(c.flat) for c in (*spec.key, *spec.header)],
        *[parts[a.name].alias(a.name) for a in spec.arrays],
        *[parts[name].alias(name) for name in spec.key_embed_order],
    ]


def first_row_per_key(flat: DataFrame, spec: DocumentSpec) -> DataFrame:
    """One whole flat row per key (nulls equal): the least under the fixed ordering.

    Ordering: key, header, embedded columns (by-key order), then each
    array's tail and other columns; ascending, nulls first.
    """
    keys = spec.doc_keys
    order = [c.flat for c in spec.first_row_order() if c.flat not in keys]
    return least_row_per_key(flat.select(*[_q(c.flat) for c in spec.flat_columns()]), keys, order)


def _present_element(arr: Repeated) -> SparkColumn:
    return F.when(tail_present(_q(arr.tail.flat)), _value_element(arr, "flat"))


def _by_key_array(collected: SparkColumn, arr: Repeated) -> SparkColumn:
    return _render_elements(first_per_leading_field(collected, "s0"), arr, "key")


def collect_by_key(flat: DataFrame, spec: DocumentSpec, array: str) -> DataFrame:
    """Per key, one element per present tail (the least by the other fields), sorted by tail; [] if none."""
    arr = next(a for a in spec.arrays if a.name == array)
    keys = spec.doc_keys
    grouped = flat.groupBy(*keys).agg(F.array_sort(F.collect_set(_present_element(arr))).alias("_set"))
    return grouped.select(*[_q(k) for k in keys], _by_key_array(F.col("_set"), arr).alias(arr.name))


def nest_by_key(flat: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Flat rows to by-key documents: exactly one per key (nulls equal).

    Header and embedded values come from the row :func:`first_row_per_key`
    picks; arrays hold one element per present tail.  Dates become
    midnight timestamps.
    """
    keys = spec.doc_keys
    order = [c.flat for c in spec.first_row_order() if c.flat not in keys]
    grouped = flat.groupBy(*keys).agg(
        F.min(F.struct(*[_q(c) for c in order])).alias("_row"),
        *[F.collect_set(_present_element(a)).alias(f"_set{i}") for i, a in enumerate(spec.arrays)],
    )
    sorted_ = grouped.select(
        *[_q(k) for k in keys],
        *[F.col(f"_row.`{c.flat}`").alias(c.flat) for c in spec.header],
        *[F.struct(*[F.col(f"_row.`{c.flat}`").alias(c.key_name) for c in e.fields]).alias(e.name) for e in spec.embeds],
        *[F.array_sort(f"_set{i}").alias(f"_set{i}") for i in range(len(spec.arrays))],
    )
    docs = sorted_.select(*_key_document_columns(spec, {
        **{a.name: _by_key_array(F.col(f"_set{i}"), a) for i, a in enumerate(spec.arrays)},
        **{e.name: _q(e.name) for e in spec.embeds},
    }))
    return normalize_types(docs)


# ---------------------------------------------------------------------------
# From the separate tables: one shuffle for the whole document
# ---------------------------------------------------------------------------


def role_union(tables: Mapping[str, DataFrame], spec: DocumentSpec, mode: str) -> DataFrame:
    """All tables as (key, one struct column per role), unioned by name.

    Child rows with a null key part can match no parent and are dropped
    here; parent rows keep null key parts (they still make a document).
    By-key arrays keep only children whose tail is present.
    """
    keys = spec.source_keys
    parts = [tables[spec.parent].select(*[_q(k) for k in keys], _packed(spec.header).alias("_h"))]
    for e in spec.embeds:
        df = tables[e.table].where(_keys_present(keys))
        parts.append(df.select(*[_q(k) for k in keys], _packed(e.fields).alias(f"_e_{e.table}")))
    for a in spec.arrays:
        df = tables[a.table].where(_keys_present(keys))
        if mode == "key":
            df = df.where(tail_present(a.tail.source))
        parts.append(df.select(*[_q(k) for k in keys], _packed(a.sort_fields).alias(f"_a_{a.table}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def fold_by_key_aggregates(union: DataFrame, spec: DocumentSpec) -> list[SparkColumn]:
    """Aggregates that fold a role union into by-key document buffers."""
    return [
        F.min("_h").alias("_h"),
        *[F.min(f"_e_{e.table}").alias(f"_e_{e.table}") for e in spec.embeds],
        *[F.collect_list(f"_a_{a.table}").alias(f"_a_{a.table}") for a in spec.arrays],
    ]


def finish_by_key(folded: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Turn folded by-key buffers into documents (keys in source names)."""
    keys = spec.source_keys
    sorted_ = folded.where(F.col("_h").isNotNull()).select(
        *[_q(k).alias(c.flat) for k, c in zip(keys, spec.key)],
        *[F.col(f"_h.s{i}").alias(c.flat) for i, c in enumerate(spec.header)],
        *[F.struct(*[F.col(f"_e_{e.table}.s{i}").alias(c.key_name) for i, c in enumerate(e.fields)]).alias(e.name)
          for e in spec.embeds],
        *[F.array_sort(f"_a_{a.table}").alias(f"_a_{a.table}") for a in spec.arrays],
    )
    docs = sorted_.select(*_key_document_columns(spec, {
        **{a.name: _by_key_array(F.col(f"_a_{a.table}"), a) for a in spec.arrays},
        **{e.name: _q(e.name) for e in spec.embeds},
    }))
    return normalize_types(docs)


def fold_tables_by_key(tables: Mapping[str, DataFrame], spec: DocumentSpec) -> DataFrame:
    """By-key documents straight from the separate tables, in one shuffle.

    One document per distinct parent key (nulls equal).  Header and each
    embedded struct come from the least row of their own table (ascending,
    nulls first), a missing child giving a struct of nulls; arrays hold,
    per present tail, the least child row by its other fields, sorted by
    tail.  Equals :func:`nest_by_key` over the flat extract.
    """
    union = role_union(tables, spec, "key")
    folded = union.groupBy(*spec.source_keys).agg(*fold_by_key_aggregates(union, spec))
    return finish_by_key(folded, spec)


def elements_by_key(table: DataFrame, spec: DocumentSpec, arr: Repeated) -> DataFrame:
    """The elements of one array of all by-key documents as rows: the document's key, ``at`` (its order) and ``element``.

    Grouped by key and tail, so a key with very many children is spread over
    tasks.  Rows of a key without a parent row are returned too.
    """
    keys = spec.source_keys
    rows = table.where(_keys_present(keys) & tail_present(arr.tail.source))
    one = rows.select(*[_q(k) for k in keys], _q(arr.tail.source).cast("long").alias("at"), _packed(arr.sort_fields).alias("_a"))
    least = one.groupBy(*keys, "at").agg(F.min("_a").alias("_a"))
    element = _render_elements(F.array("_a"), arr, "key")[0].alias("element")
    return least.select(*[_q(k).alias(c.flat) for k, c in zip(keys, spec.key)], "at", element)


def fold_tables_by_value(tables: Mapping[str, DataFrame], spec: DocumentSpec) -> DataFrame:
    """By-value documents straight from the separate tables, in one shuffle.

    Per key, the distinct header, embedded and array structs are collected
    once; documents are the product of distinct headers and distinct
    embedded structs (a missing child giving nulls), each carrying the
    key's sorted child sets (one all-null element when a child is
    missing).  Equals :func:`nest_by_value` over the flat extract.
    """
    keys = spec.source_keys
    union = role_union(tables, spec, "value")
    folded = union.groupBy(*keys).agg(
        F.collect_set("_h").alias("_h"),
        *[F.collect_set(f"_e_{e.table}").alias(f"_e_{e.table}") for e in spec.embeds],
        *[F.collect_set(f"_a_{a.table}").alias(f"_a_{a.table}") for a in spec.arrays],
    ).where(F.size("_h") > 0)
    arr_types = {a.table: folded.schema[f"_a_{a.table}"].dataType for a in spec.arrays}
    with_arrays = folded.select(
        *[_q(k) for k in keys],
        "_h",
        *[f"_e_{e.table}" for e in spec.embeds],
        *[F.when(F.size(f"_a_{a.table}") == 0, F.array(F.lit(None).cast(arr_types[a.table].elementType)))
          .otherwise(F.array_sort(f"_a_{a.table}")).alias(f"_a_{a.table}") for a in spec.arrays],
    )
    exploded = with_arrays.withColumn("_h", F.explode("_h"))
    for e in spec.embeds:
        exploded = exploded.withColumn(f"_e_{e.table}", F.explode_outer(f"_e_{e.table}"))
    return exploded.select(
        *[_q(k).alias(c.flat) for k, c in zip(keys, spec.key)],
        *[F.col(f"_h.s{i}").alias(c.flat) for i, c in enumerate(spec.header)],
        *[_render_elements(F.col(f"_a_{a.table}"), a, "value").alias(a.name) for a in spec.arrays],
        *[F.struct(*[F.col(f"_e_{spec.embed(name).table}.s{i}").alias(c.value_name)
                     for i, c in enumerate(spec.embed(name).fields)]).alias(name)
          for name in spec.value_embed_order],
    )


def by_value_to_target(docs: DataFrame, spec: DocumentSpec) -> DataFrame:
    """By-value documents in the by-key (stored) shape.

    Dates become midnight timestamps, array element fields take their
    by-key names and embedded structs their by-key order.
    """
    def rename_elements(a: Repeated) -> SparkColumn:
        return F.transform(_q(a.name), lambda x: F.struct(*[x[c.value_name].alias(c.key_name) for c in a.fields]))

    def rename_embed(e: Embedded) -> SparkColumn:
        return F.struct(*[F.col(f"`{e.name}`.`{c.value_name}`").alias(c.key_name) for c in e.fields])

    shaped = docs.select(*_key_document_columns(spec, {
        **{a.name: rename_elements(a) for a in spec.arrays},
        **{e.name: rename_embed(e) for e in spec.embeds},
    }))
    return normalize_types(shaped)
