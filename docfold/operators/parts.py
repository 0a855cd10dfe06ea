"""Documents in numbered parts of bounded size.

A document store limits a document's size, and a group scheme's policy can
hold more riders than fit.  Such a document is stored as several: part 0 has
all fields and the first elements of its arrays, later parts have the key and
the elements that follow.  Parts joined in order give the document again.

Elements travel as rows of their own, and their places are counted over sorted
ranges, so no task holds all elements of a large document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.session import new_run_folder

#: Bytes of an element besides its texts.
ELEMENT_BYTES = 128


def _size(element: Column, kind: T.StructType) -> Column:
    texts = [F.coalesce(F.octet_length(element[f.name]), F.lit(0)) for f in kind if isinstance(f.dataType, T.StringType)]
    return sum(texts, F.lit(ELEMENT_BYTES)).cast("long")


def exploded(docs: DataFrame, keys: Sequence[str], array: str) -> DataFrame:
    """The elements of ``array`` as rows: the document's key, ``at`` (its order) and ``element``."""
    return docs.select(*keys, F.posexplode(array).alias("at", "element")).withColumn("at", F.col("at").cast("long"))


def in_parts(docs: DataFrame, keys: Sequence[str], arrays: Sequence[str], limit: int) -> DataFrame:
    """``docs`` (one per key) with ``part`` after the key; see :func:`assembled_parts`."""
    elements = {a: exploded(docs, keys, a) for a in arrays}
    return assembled_parts(docs.drop(*arrays), elements, keys, limit).select(*keys, "part", *[c for c in docs.columns if c not in keys])


def _sizes_before(elements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``elements`` with ``_before``: the size of the elements before each one in its document.

    The rows are sorted into ranges.  Sums within a range and the ranges' totals
    for the same key add up, so a key is never brought together.
    """
    folder = new_run_folder(elements.sparkSession, "elements")
    order = [*[F.col(f"`{k}`") for k in keys], F.col("_array"), F.col("_at")]
    # Ranges are drawn anew in every run: all steps must see the same ones.
    elements.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    placed = elements.sparkSession.read.parquet(folder)
    same = ["_range", *keys]
    within = Window.partitionBy(*same).orderBy("_array", "_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = placed.groupBy(*same).agg(F.sum("_size").alias("_total"))  # a key has a row for each range that it reaches into
    totals = totals.withColumn("_ranges", F.sum("_total").over(earlier) - F.col("_total")).where(F.col("_ranges") > 0)
    equal = F.col("e._range") == F.col("r._range")
    for k in keys:
        equal = equal & F.col(f"e.`{k}`").eqNullSafe(F.col(f"r.`{k}`"))
    summed = placed.withColumn("_sum", F.sum("_size").over(within) - F.col("_size"))
    # Only keys that reach over a range's edge are left in the totals: fewer than there are ranges.
    joined = summed.alias("e").join(F.broadcast(totals).alias("r"), equal, "left")
    return joined.select("e.*", (F.col("e._sum") + F.coalesce("r._ranges", F.lit(0))).alias("_before"))


def assembled_parts(heads: DataFrame, elements: Mapping[str, DataFrame], keys: Sequence[str], limit: int) -> DataFrame:
    """Documents in parts from their ``heads`` (one row per key, without arrays) and each array's ``elements``.

    Elements have the key, ``at`` and ``element``.  There is a row for each part
    that has elements, and always part 0, which alone has the head's fields.  An
    element's part is the size of the elements before it in the document, in the
    order of the arrays, divided by ``limit`` bytes.  Every element's key must
    have a head.
    """
    keys, arrays = list(keys), list(elements)
    kinds = {a: elements[a].schema["element"].dataType for a in arrays}
    rows = None
    for number, (a, some) in enumerate(elements.items()):
        one = some.select(
            *keys, F.lit(number).alias("_array"), F.col("at").alias("_at"), _size(F.col("element"), kinds[a]).alias("_size"),
            *[(F.col("element") if b == a else F.lit(None).cast(kinds[b])).alias(b) for b in arrays],
        )
        rows = one if rows is None else rows.unionByName(one)
    part = F.floor(F.col("_before") / limit).cast("long").alias("part")
    pieces = _sizes_before(rows, keys).select(*keys, part, "_array", "_at", *arrays)
    rest = [c for c in heads.columns if c not in keys]
    both = pieces.unionByName(
        heads.select(*keys, F.lit(0).cast("long").alias("part"), F.struct(*rest).alias("_head")), allowMissingColumns=True
    )
    of = {a: F.array_sort(F.collect_list(F.when(F.col("_array") == n, F.struct("_at", F.col(a).alias("e"))))) for n, a in enumerate(arrays)}
    joined = both.groupBy(*keys, "part").agg(F.first("_head", ignorenulls=True).alias("_head"), *[c.alias(a) for a, c in of.items()])
    values = [F.transform(a, lambda x: x["e"]).alias(a) for a in arrays]
    return joined.select(*keys, "part", *[F.col(f"_head.`{c}`").alias(c) for c in rest], *values)
