"""Control figures of a migration: what became of every source row, and totals of the stored book."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.nest import tail_present
from docfold.spec import DocumentSpec

ORPHAN, ABSENT_TAIL, STORED, REPEAT, SUPERSEDED = "orphan", "absent_tail", "stored", "repeat", "superseded"
MONEY = "decimal(25,2)"


def _fates_by_key(
    table: DataFrame, keys: Sequence[str], tail: str | None, values: Sequence[str], amount: str | None
) -> DataFrame:
    """Per key and fate: rows and amount, as if every key had a document.

    Equal rows are counted first, then the least ones of each place are
    found, so a key with very many rows is summed up by all tasks.
    """
    place = [*keys, *([tail] if tail else [])]
    money = (F.col(amount) if amount else F.lit(None)).cast(MONEY)
    equal = table.groupBy(*place, *[c for c in values if c != tail]).agg(F.count("*").alias("_n"))
    equal = equal.select(*place, F.struct(*[c for c in values if c != tail]).alias("_values"), money.alias("_one"), "_n")
    places = equal.groupBy(*place).agg(
        F.min(F.struct("_values", "_one", "_n")).alias("_least"), F.sum("_n").alias("_rows"),
        F.sum(F.col("_one") * F.col("_n")).alias("_amount"), F.sum(F.when(F.col("_one").isNotNull(), F.col("_n"))).alias("_filled"),
    )
    one, n = F.col("_least._one"), F.col("_least._n")
    others = F.coalesce("_filled", F.lit(0)) - F.when(one.isNotNull(), n).otherwise(0)
    rest = F.when(others > 0, F.col("_amount") - F.coalesce(one * n, F.lit(0)))

    def fate(name: str, rows: SparkColumn, total: SparkColumn) -> SparkColumn:
        return F.struct(F.lit(name).alias("fate"), rows.cast("long").alias("rows"), total.cast(MONEY).alias("amount"))

    found = F.array(fate(STORED, F.lit(1), one), fate(REPEAT, n - 1, one * (n - 1)), fate(SUPERSEDED, F.col("_rows") - n, rest))
    if tail:
        absent = F.array(fate(ABSENT_TAIL, F.col("_rows"), F.col("_amount")))
        found = F.when(F.coalesce(tail_present(tail), F.lit(False)), found).otherwise(absent)
    fates = places.select(*keys, F.inline(found)).where("rows > 0")
    return fates.groupBy(*keys, "fate").agg(F.sum("rows").alias("rows"), F.sum("amount").cast(MONEY).alias("amount"))


def control_totals(tables: Mapping[str, DataFrame], spec: DocumentSpec, amounts: Mapping[str, str]) -> DataFrame:
    """Rows and amount of every source table by what a by-key migration does with them.

    * ``orphan``: a child row whose key equals no parent row's (null matches nothing);
    * ``absent_tail``: a row of a repeated child whose tail is null or zero;
    * ``stored``: the one row whose values stand in the document, per key, and per tail for repeated children;
    * ``repeat``: a further row with the same values;
    * ``superseded``: a row with other values in the same place.

    ``amounts`` names the column to add up, by table; amounts ignore nulls
    and are null where there is nothing to add.  A table's rows add up to its
    row count, and the parent's stored rows are the documents.
    """
    keys = spec.source_keys
    parents = tables[spec.parent].select(*keys).distinct().withColumn("_known", F.lit(True))
    header = [c.source for c in spec.header]
    found = {spec.parent: _fates_by_key(tables[spec.parent], keys, None, header, amounts.get(spec.parent))}
    for child in (*spec.arrays, *spec.embeds):
        tail = child.tail.source if child in spec.arrays else None
        values = [c.source for c in (child.sort_fields if tail else child.fields)]
        fates = _fates_by_key(tables[child.table], keys, tail, values, amounts.get(child.table)).join(parents, keys, "left")
        found[child.table] = fates.withColumn("fate", F.when(F.col("_known"), F.col("fate")).otherwise(ORPHAN))
    totals = [
        fates.groupBy(F.lit(name).alias("table_name"), "fate").agg(F.sum("rows").alias("rows"), F.sum("amount").cast(MONEY).alias("amount"))
        for name, fates in found.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def book_summary(docs: DataFrame) -> DataFrame:
    """Documents, array elements and amounts by branch, policy type and issue year, with subtotals.

    ``level`` says how many of the three columns a row is grouped by, from 3
    to 0 (the whole book); it tells the group of a null value from a
    subtotal.  Amounts ignore nulls and are null where there is nothing to
    add.  Subtotals are made from the finest groups, not from the documents.
    """
    groups = ["owningLocation", "policyType", "issueYear"]

    def added(field: str) -> SparkColumn:
        given = F.filter(F.transform("riderDetails", lambda r: r[field].cast(MONEY)), lambda x: x.isNotNull())
        total = F.aggregate(given, F.lit(0).cast(MONEY), lambda a, x: (a + x).cast(MONEY))
        return F.when(F.size(given) > 0, total)

    measures = {
        "documents": F.lit(1).cast("long"), "sumAssured": F.col("sumAssured"),
        "nominees": F.coalesce(F.size("nomineeDetails"), F.lit(0)).cast("long"),
        "riders": F.coalesce(F.size("riderDetails"), F.lit(0)).cast("long"),
        "riderSumAssured": added("riderSumAssured"), "riderPremium": added("riderPremium"),
    }
    rows = docs.select("owningLocation", "policyType", F.year("issueDate").alias("issueYear"), *[c.alias(n) for n, c in measures.items()])
    kinds = {n: MONEY if n.endswith(("Assured", "Premium")) else "long" for n in measures}
    sums = [F.sum(n).cast(kind).alias(n) for n, kind in kinds.items()]
    level = (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level")
    return rows.groupBy(*groups).agg(*sums).rollup(*groups).agg(level, *sums).select("level", *groups, *measures)
