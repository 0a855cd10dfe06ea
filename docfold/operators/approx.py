"""Sketch-based monitoring of the source tables.

* distinct policy numbers per branch with HyperLogLog++ (``rsd`` 1%, so
  5% is five standard errors);
* quantiles of the sum assured with the Greenwald-Khanna summary that
  ``percentile_approx`` keeps (rank error at most ``1 / accuracy``);
* heavy keys: keys holding at least a given share of a table's rows.
  Counting per key is a partial aggregate, so the shuffle carries one
  row per key and task; at most ``1 / share`` keys can qualify.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` (nulls a group of their own)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("distinct_estimate"))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """One row per q: a value of the data whose rank lies within ``n / accuracy`` of ``q * n``."""
    qs = list(qs)
    summary = df.where(F.col(value).isNotNull()).agg(F.percentile_approx(value, qs, accuracy).alias("v"))
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.value").alias("value"))


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float = 0.01) -> DataFrame:
    """Keys (nulls equal) holding at least ``share`` of the rows: row count and share."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") >= total * F.lit(share)).select(
        *keys, F.col("rows").cast("double").alias("rows_estimate"), (F.col("rows") / total).cast("double").alias("share")
    )
