"""Vectors that can be compared, as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components this large or larger count as not finite: their steps would not fit a long.
TOO_LARGE = float(1 << 32)


def finite_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` whose vector has finite components only and the most common length (of equals, the smallest)."""
    doubles = F.col(column).cast("array<double>")
    finite = rows.filter(
        (F.size(doubles) > 0) & F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    )
    common = finite.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return finite.filter(F.size(column) == (common["width"] if common else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors without nulls as a matrix of doubles."""
    if not len(vectors):
        return np.zeros((0, 0))
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
