"""Left joins of a parent table to its child tables, safe under key skew.

The flat extract is the left join of the parent to every child on the
composite key.  A parent with n rows in one child and r in another yields
n x r rows, so one heavy key (a group scheme with a tenth of all riders)
would put a large share of the output into a single join task.

A key is heavy when it yields more than ``rows_per_task`` joined rows,
whatever its share of the tables.  :func:`left_join_chain` sends all other
keys through a plain chain of left joins, partitioned once by the key, and
the heavy keys' rows through :func:`spread_left_join`, which deals each
key's product out in parts of about ``rows_per_task`` rows.  The list of
heavy keys is a table of its own: it is never collected, and Spark broadcasts
it only when it has measured it as small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.session import new_run_folder

#: Joined rows of one key that a task should make at most.
ROWS_PER_TASK = 500_000


def keys_over_share(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of ``df``'s rows, with ``rows`` and ``share``.

    Null key parts group together.  Counting is a partial aggregate, so a
    heavy key costs one row per map task in the shuffle.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= total * F.lit(min_share)).withColumn(
        "share", (F.col("rows") / total).cast("double"))


def _present(keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"`{k}`").isNotNull() for k in keys])


def heavy_keys(parent: DataFrame, children: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Keys whose left join to all ``children`` has more than ``rows_per_task`` rows.

    ``child<i>`` says how the join to the i-th child is dealt out: the child's
    ``rows`` of the key go to ``buckets`` and the rows joined before to
    ``slices``, so that a pair of both makes about ``rows_per_task`` rows.
    Only a child with fewer rows than buckets needed has its left side sliced.
    """
    tables = [parent, *children]
    tagged = reduce(DataFrame.unionByName, [
        t.where(_present(keys)).select(*keys, F.lit(i).alias("_table")) for i, t in enumerate(tables)])
    counts = tagged.groupBy(*keys).agg(
        *[F.count_if(F.col("_table") == i).cast("double").alias(f"_n{i}") for i in range(len(tables))])
    joined, parts = F.col("_n0"), []
    for i in range(len(children)):
        own = F.greatest(F.col(f"_n{i + 1}"), F.lit(1.0))
        joined = joined * own
        buckets = F.least(own, F.ceil(joined / rows_per_task).cast("double"))
        parts.append(F.struct(
            F.col(f"_n{i + 1}").cast("bigint").alias("rows"), buckets.cast("bigint").alias("buckets"),
            F.ceil(joined / (buckets * rows_per_task)).cast("bigint").alias("slices"),
        ).alias(f"child{i}"))
    return counts.where(joined > rows_per_task).select(*keys, *parts)


def spread_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], parts: DataFrame) -> DataFrame:
    """``left LEFT JOIN right USING (keys)`` for the keys of ``parts``, each dealt out over many tasks.

    ``parts`` has a struct ``part`` (rows, buckets, slices) for each key, see
    :func:`heavy_keys`.  Equal right rows travel as one row with a count, cut
    into as many pieces as buckets need, so repeats are spread as well.
    ``left`` has a column ``_turn`` that tells its equal rows apart; it is
    kept up to date.
    """
    values = [c for c in right.columns if c not in keys]
    size = F.ceil(F.col("part.rows") / F.col("part.buckets"))
    pieces = (
        right.join(parts, keys).groupBy(*right.columns, "part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_n") / size) - 1)))
        .withColumn("_copies", F.least(size, F.col("_n") - F.col("_piece") * size))
        .withColumn("_bucket", F.pmod(F.xxhash64(*values, "_piece"), F.col("part.buckets")))
        .withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("part.slices") - 1)))
        .drop("part", "_n")
    )
    dealt = (
        left.join(parts, keys)
        .withColumn("_slice", F.pmod(F.xxhash64(*left.columns), F.col("part.slices")))
        .withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("part.buckets") - 1)))
    )
    # A left row is in every bucket; those without right rows count only if the key has none at all.
    joined = dealt.join(pieces, [*keys, "_slice", "_bucket"], "left").where("_copies IS NOT NULL OR part.rows = 0")
    copies = F.sequence(F.lit(1).cast("bigint"), F.coalesce("_copies", F.lit(1)))
    return joined.withColumn("_copy", F.explode(copies)).withColumn(
        "_turn", F.xxhash64("_turn", "_piece", "_copy")).select(*left.columns, *values)


def left_join_chain(
    parent: DataFrame,
    children: Sequence[DataFrame],
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``parent`` left-joined to each child in turn on ``keys``, with heavy keys spread over tasks.

    Rows of all other keys go through a plain chain of left joins: every input
    is shuffled once on the key and the joined rows stay partitioned by it, so
    no join in the chain re-shuffles the growing left side.  The two parts are
    unioned; together they equal the plain left joins.  With no heavy key the
    plan is the plain chain alone.  Keys compare by equality, so a null key
    part matches nothing.
    """
    keys, spark = list(keys), parent.sparkSession
    folder = new_run_folder(spark, "heavy-keys")
    heavy_keys(parent, children, keys, rows_per_task).write.parquet(folder)
    heavy = spark.read.parquet(folder)
    if heavy.isEmpty():
        return reduce(lambda out, child: out.join(child, keys, "left"), children, parent)
    names = heavy.select(*keys)
    plain = parent.join(names, keys, "left_anti")
    spread = parent.join(names, keys, "left_semi").withColumn("_turn", F.lit(0).cast("bigint"))
    for i, child in enumerate(children):
        plain = plain.join(child.join(names, keys, "left_anti"), keys, "left")
        spread = spread_left_join(spread, child, keys, heavy.select(*keys, F.col(f"child{i}").alias("part")))
    return plain.unionByName(spread.drop("_turn"))


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per fully present key (a null key part matches nothing in a join)."""
    present = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def replicate_by_count(df: DataFrame, keys: Sequence[str], counts: DataFrame, name: str = "rows") -> DataFrame:
    """Repeat each row ``max(1, count)`` times, with ``count`` looked up by key.

    This is a left join to a child table that contributes no column: only
    its row multiplicity matters, so the child is reduced to one count per
    key before the join.
    """
    joined = df.join(counts, list(keys), "left")
    return joined.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce(F.col(name), F.lit(1)), F.lit(1))))
    ).select(*[F.col(f"`{c}`") for c in df.columns])
