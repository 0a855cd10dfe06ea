"""Data-quality reports over the source tables and the stored documents.

These explain why documents come out as they do: repeated and conflicting
rows, children that miss their parent (orphans, or branch codes that
differ only in case and padding), parents without children, tails used
twice, and the fan-out of the flat join.  Wherever a report only needs
counts per key, each table is first reduced to one row per key (a partial
aggregate, so a heavy key costs one buffer per task) and only those small
tables are joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.operators.nest import role_union, tail_present
from docfold.spec import DocumentSpec


def _q(n: str) -> SparkColumn:
    return F.col(f"`{n}`")


def _any_null(keys: Sequence[str]) -> SparkColumn:
    cond = F.lit(False)
    for k in keys:
        cond = cond | _q(k).isNull()
    return cond


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_profile(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: rows, distinct keys, rows with a null key part, repeated keys, exact repeated rows."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1))).agg(F.count(F.lit(1))).scalar()
    return counts.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("key_count"),
        F.coalesce(F.sum(F.when(_any_null(keys), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"),
    ).select("*", (F.col("row_count") - distinct_rows).cast("bigint").alias("repeated_rows"))


def source_key_profile(tables: Mapping[str, DataFrame], keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """:func:`key_profile` for each named table."""
    return _union_all([key_profile(tables[n], keys, n) for n in names])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns, nulls equal) with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_parents(parent: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Keys whose rows hold two or more distinct attribute tuples: ``versions`` and ``rows``."""
    per_version = parent.groupBy(*keys, *attributes).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
        .where(F.col("versions") >= 2)
        .select(*keys, F.col("versions").cast("bigint"), F.col("rows").cast("bigint"))
    )


def repeated_tails(child: DataFrame, keys: Sequence[str], tail: str, values: Sequence[str], name: str) -> DataFrame:
    """(key, tail) groups (nulls equal) holding two or more distinct value tuples."""
    versions = child.select(*keys, tail, *values).distinct().groupBy(*keys, tail).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return versions.where(F.col("versions") >= 2).select(F.lit(name).alias("table_name"), *keys, tail, "versions")


def _parent_keys(parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parent.select(*keys).distinct()


def orphan_children(parent: DataFrame, children: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Per child table and key (nulls equal), child rows with no exactly matching parent."""
    parents = _parent_keys(parent, keys)
    parts = []
    for name, child in children.items():
        counts = child.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        orphans = counts.join(parents, list(keys), "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), *keys, "rows"))
    return _union_all(parts)


def policies_missing_children(parent: DataFrame, children: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Per child table, distinct parent keys (nulls equal) with no matching child row."""
    parents = _parent_keys(parent, keys)
    parts = []
    for name, child in children.items():
        present = child.select(*keys).distinct()
        missing = parents.join(present, list(keys), "left_anti")
        parts.append(missing.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("policies_without")))
    return _union_all(parts)


def key_hygiene(parent: DataFrame, children: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Child rows that miss their parent only by the case or padding of the location code.

    ``keys`` is (number, code).  A child key matching no parent exactly,
    whose code trimmed of spaces and upper-cased equals a parent's code
    for the same number, is reported with the parent's code.
    """
    number, code = keys
    parents = _parent_keys(parent, keys)
    matches = parents.where(_q(code).isNotNull()).select(
        _q(number).alias("_number"), _q(code).alias("matched_location")
    )
    parts = []
    for name, child in children.items():
        counts = child.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        missed = counts.join(parents, list(keys), "left_anti").where(_q(code).isNotNull())
        fixed = missed.join(
            matches,
            (F.col(number) == F.col("_number")) & (F.upper(F.trim(_q(code))) == F.col("matched_location")),
        )
        parts.append(fixed.select(F.lit(name).alias("table_name"), _q(number), _q(code), "matched_location", "rows"))
    return _union_all(parts)


ORPHAN, ABSENT_TAIL, VALID = "orphan", "absent_tail", "valid"


def classify_children(parent: DataFrame, child: DataFrame, keys: Sequence[str], tail: str) -> DataFrame:
    """Every child row with ``status``: orphan, absent_tail or valid.

    A row is an orphan when no parent has exactly its key; otherwise its
    tail must be present (not null, not zero).  The parent keys are one
    row per key, so a heavy child key is only on the streamed side of the
    join, where adaptive execution can split it.
    """
    parents = _parent_keys(parent, keys).withColumn("_has_parent", F.lit(True))
    joined = child.join(parents, list(keys), "left")
    status = (
        F.when(F.col("_has_parent").isNull(), F.lit(ORPHAN))
        .when(~tail_present(tail), F.lit(ABSENT_TAIL))
        .otherwise(F.lit(VALID))
    )
    return joined.withColumn("status", status).drop("_has_parent").select(*child.columns, "status")


def quarantine(classified: Mapping[str, DataFrame], keys: Sequence[str], tail: str) -> DataFrame:
    """The quarantined rows of classified child tables, with the reason."""
    parts = [
        df.where(F.col("status") != VALID).select(
            F.lit(name).alias("table_name"), *keys, tail, F.col("status").alias("reason")
        )
        for name, df in classified.items()
    ]
    return _union_all(parts)


def fanout_counts(tables: Mapping[str, DataFrame], spec: DocumentSpec) -> DataFrame:
    """Per parent key (nulls equal): parent rows and matching rows of each child table.

    One shuffle: every table contributes (key, table tag), children only
    for fully present keys, and a single aggregate counts per tag.
    """
    keys = spec.source_keys
    parts = [tables[spec.parent].select(*keys, F.lit(spec.parent).alias("_t"))]
    for n in spec.child_tables:
        parts.append(tables[n].where(~_any_null(keys)).select(*keys, F.lit(n).alias("_t")))
    union = _union_all(parts)
    names = [spec.parent, *spec.child_tables]
    return union.groupBy(*keys).agg(
        *[F.count_if(F.col("_t") == n).cast("bigint").alias(n) for n in names]
    ).where(F.col(spec.parent) > 0)


def child_fanout_top(tables: Mapping[str, DataFrame], spec: DocumentSpec, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most flat-join rows, with their nominee and rider counts."""
    counts = fanout_counts(tables, spec)
    flat_rows = F.col(spec.parent)
    for n in spec.child_tables:
        if n in [c.table for c in (*spec.arrays, *spec.embeds)]:
            flat_rows = flat_rows * F.greatest(F.col(n), F.lit(1))
    ranked = counts.select(
        *[_q(c.source).alias(c.flat) for c in spec.key],
        flat_rows.cast("bigint").alias("flat_rows"),
        *[F.col(a.table).alias(f"{a.table}_rows") for a in spec.arrays],
    )
    order = [F.col("flat_rows").desc(), *[_q(c.flat).asc_nulls_first() for c in spec.key]]
    top = ranked.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ranked.columns)


def document_size_profile(docs: DataFrame, arrays: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Documents per distinct tuple of array lengths (an empty array counting 0)."""
    return docs.groupBy(*[F.size(_q(a)).cast("int").alias(n) for a, n in zip(arrays, names)]).agg(
        F.count(F.lit(1)).cast("bigint").alias("documents")
    )


def unnest_documents(docs: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Stored (by-key) documents back to flat rows: a product of the arrays per document.

    An empty array counts as one null element; target-only fields are
    dropped; embedded fields are copied to every row.
    """
    out = docs
    for a in spec.arrays:
        out = out.withColumn(f"_x_{a.table}", F.explode_outer(_q(a.name)))
    cols = []
    for c in spec.flat_columns():
        if c in spec.key or c in spec.header:
            cols.append(_q(c.flat))
            continue
        owner = next(x for x in (*spec.arrays, *spec.embeds) if c in x.fields)
        if owner in spec.arrays:
            cols.append(F.col(f"_x_{owner.table}.`{c.key_name}`").alias(c.flat))
        else:
            cols.append(F.col(f"`{owner.name}`.`{c.key_name}`").alias(c.flat))
    return out.select(*cols)


def by_value_by_key_sizes(tables: Mapping[str, DataFrame], spec: DocumentSpec) -> DataFrame:
    """Per parent key, the by-value document count and array sizes beside the by-key sizes.

    Computed from the tables alone: by-value documents of a key
    are the distinct headers times the distinct embedded tuples (at least
    one each), every one carrying the key's distinct child set (at least
    one element); by-key arrays hold one element per distinct present
    tail.
    """
    keys = spec.source_keys
    union = role_union(tables, spec, "value")
    # Distinct rows are counted per key and tail first, then per key: no set is gathered.
    counts = {"_headers": "_h"} | {f"_n_{e.table}": f"_e_{e.table}" for e in spec.embeds} | {
        f"_v_{a.table}": f"_a_{a.table}" for a in spec.arrays}
    tails = [F.col(f"_a_{a.table}.s0").alias(f"_t_{a.table}") for a in spec.arrays]
    by_tail = union.distinct().groupBy(*keys, *tails).agg(*[F.count(role).alias(name) for name, role in counts.items()])
    folded = by_tail.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts],
        *[F.count_if(tail_present(F.col(f"_t_{a.table}"))).alias(f"_k_{a.table}") for a in spec.arrays],
    ).where(F.col("_headers") > 0)
    docs = F.col("_headers")
    for e in spec.embeds:
        docs = docs * F.greatest(F.col(f"_n_{e.table}"), F.lit(1))
    return folded.select(
        *[_q(c.source).alias(c.flat) for c in spec.key],
        docs.cast("bigint").alias("value_documents"),
        *[x for a in spec.arrays for x in (
            F.greatest(F.col(f"_v_{a.table}"), F.lit(1)).cast("int").alias(f"value_{a.table}s"),
            F.col(f"_k_{a.table}").cast("int").alias(f"key_{a.table}s"),
        )],
    )


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str], group: str, amount: str) -> DataFrame:
    """Per ``group`` value: documents on each side, overlap, one-sided counts and amount sums."""
    s = source.select(*keys, F.col(amount).alias("_s_amount"), F.lit(True).alias("_s")).alias("s")
    t = target.select(*keys, F.col(amount).alias("_t_amount"), F.lit(True).alias("_t")).alias("t")
    on = F.lit(True)
    for k in keys:
        on = on & F.col(f"s.`{k}`").eqNullSafe(F.col(f"t.`{k}`"))
    joined = s.join(t, on, "full_outer").select(
        F.coalesce(F.col(f"s.`{group}`"), F.col(f"t.`{group}`")).alias(group),
        F.col("_s").isNotNull().alias("in_s"), F.col("_t").isNotNull().alias("in_t"), "_s_amount", "_t_amount",
    )
    return joined.groupBy(group).agg(
        F.count_if("in_s").cast("bigint").alias("source_docs"),
        F.count_if("in_t").cast("bigint").alias("target_docs"),
        F.count_if(F.col("in_s") & F.col("in_t")).cast("bigint").alias("both"),
        F.count_if(F.col("in_s") & ~F.col("in_t")).cast("bigint").alias("source_only"),
        F.count_if(~F.col("in_s") & F.col("in_t")).cast("bigint").alias("target_only"),
        F.sum("_s_amount").cast("decimal(25,2)").alias("source_sum_assured"),
        F.sum("_t_amount").cast("decimal(25,2)").alias("target_sum_assured"),
    )


#: Format of a bank branch code: four letters, a zero, six letters or digits.
IFSC_PATTERN = r"^[A-Z]{4}0[A-Z0-9]{6}\z"
#: Format of an account number: nine to eighteen digits, leading zeros kept.
ACCOUNT_PATTERN = r"^[0-9]{9,18}\z"


def invalid_accounts(bank: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bank rows whose account number or branch code breaks its format, with the first failing rule.

    Missing values are reported as missing; values are checked exactly as
    stored (a leading space or a dash makes an account number invalid).
    """
    reason = (
        F.when(F.col("account_number").isNull(), F.lit("missing_account_number"))
        .when(~F.col("account_number").rlike(ACCOUNT_PATTERN), F.lit("bad_account_number"))
        .when(F.col("ifsc_code").isNull(), F.lit("missing_ifsc_code"))
        .when(~F.col("ifsc_code").rlike(IFSC_PATTERN), F.lit("bad_ifsc_code"))
    )
    return bank.select(*keys, "bank_name", "account_number", "ifsc_code", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def label_variants(df: DataFrame, column: str) -> DataFrame:
    """Raw spellings of a label grouped by its normal form (trimmed, lower case), with row counts."""
    normal = F.lower(F.trim(F.col(column)))
    return df.where(F.col(column).isNotNull()).groupBy(normal.alias("normalized"), F.col(column).alias("variant")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
