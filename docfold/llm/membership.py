"""A bitmap of fixed size that tells which hashes cannot be in a set.

Tasks test rows against it before a shuffle.  Rows that pass by chance are
sorted out by the join that follows, so a full bitmap costs time, not results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 MB; a few hundred thousand hashes leave it almost empty.
BITS = 1 << 24


def bitmap_of(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit hashes; at most BITS / 32 words reach the caller."""
    place = F.pmod(F.col(column), F.lit(BITS))
    words = hashes.select(F.shiftright(place, 5).alias("word"), F.expr(f"shiftleft(1L, cast(pmod({column}, {BITS}) % 32 AS int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(BITS // 32, dtype="<u4")
    out[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return out


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be in the bitmap's set."""
    place = hashes & (BITS - 1)
    return (bitmap[place >> 5] >> (place & 31).astype(np.uint32) & 1).astype(bool)
