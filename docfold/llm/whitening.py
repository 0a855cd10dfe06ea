"""Whitening of embeddings from exact cross-products.

Embeddings crowd along a few directions, which makes all of them look alike.
Whitened coordinates have mean 0, variance 1 and no correlation.  They need
the covariance of all vectors, and sums of floating-point products depend on
the order in which tasks finish.  So components are first cut into integer
steps, and their cross-products are counted, not multiplied: for a block of
rows, bit ``a`` of dimension ``i`` over all rows is one string of bits, and

    sum of x_i * x_j  =  sum over bits a, b of 2^(a+b) * popcount(plane(i, a) AND plane(j, b)).

Steps are taken from each block's smallest value, which keeps the planes few.
Every task hands on one exact sum per pair of dimensions, whatever its number
of rows; the covariance is centred in integers and only then becomes doubles.

Defined results: rows without a usable vector (see ``finite_vectors``) are
left out; directions in which the vectors do not vary have no component, so
equal vectors, a single row and an empty table give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.llm.vectors import finite_vectors, matrix

STEPS_PER_UNIT = 1024
#: Added to every step count, so that they are positive for vectors of ordinary length.
OFFSET = 100_000
#: Rows whose bits are packed at once.
BLOCK = 1 << 16
#: Variance below this share of the whole is rounding, not a direction.
LEAST_SHARE = 1e-12


def steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole steps."""
    return np.floor(vectors * STEPS_PER_UNIT).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of ``x[:, i] * x[:, j]`` as Python integers, from bit planes."""
    n, width = x.shape
    low = x.min(axis=0)
    above = (x - low).astype(np.uint64)
    bits = max(int(above.max()).bit_length(), 1)
    planes = np.zeros((width, bits, -(-n // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((above >> np.uint64(b) & np.uint64(1)).astype(bool), axis=0)
        planes[:, b, : len(packed)] = packed.T
    words = planes.view(np.uint64)
    # Sums of a block fit 64 bits unless values spread very far.
    kind = np.int64 if 2 * bits + n.bit_length() < 63 else object
    products = np.zeros((width, width), dtype=object)
    for i in range(width):
        for a in range(bits):
            if words[i, a].any():
                common = np.bitwise_count(words[i, a] & words[i:]).sum(axis=2, dtype=np.int64)
                weights = np.array([1 << (a + b) for b in range(bits)], dtype=kind)
                products[i, i:] += common.astype(kind, copy=False) @ weights
    products = np.triu(products) + np.triu(products, 1).T
    low, sums = low.astype(object), above.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: components in columns, by falling variance."""

    n: int
    #: Sum of every dimension's steps.
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / self.total_variance if len(self.variances) else self.variances

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened coordinates of rows of steps, and their exact squared distances from the mean, times n^2."""
        n, sums = self.n, np.array(self.sums, dtype=object)
        near = np.array([s // n for s in self.sums], dtype=np.int64)
        rest = sums - n * near.astype(object)  # the mean lies rest / n above the step below it
        y = x - near
        whitened = (y - (rest / n).astype(np.float64)) @ self.components / np.sqrt(self.variances)
        largest = int(np.abs(y).max(initial=0)) + 1
        if largest * max(largest, n) * len(near) < 1 << 62:
            rest = rest.astype(np.int64)
        else:
            y = y.astype(object)
        squares, across = (y * y).sum(axis=1).astype(object), (y @ rest).astype(object)
        away = n * (n * squares - 2 * across) + sum(int(r) ** 2 for r in rest)
        return whitened, away.tolist()


def fit_whitening(rows: DataFrame, most: int | None = None, column: str = "embedding") -> Whitening:
    """The first ``most`` components of all ``rows`` (as ``finite_vectors`` gives them)."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                x = steps(matrix(batch.column(0).slice(a, BLOCK)))
                # A dimension that is always 1 brings the sums and the number of rows.
                own = cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
                total = own if total is None else total + own
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(t) for t in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    parts = rows.select(column).mapInArrow(scatter, "i int, j int, total decimal(38,0)")
    found = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()  # one row per pair of dimensions
    if not found:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
    products = {(r["i"], r["j"]): int(r["total"]) for r in found}
    n, width = products[0, 0], max(j for _, j in products)
    sums = [products[0, i + 1] for i in range(width)]
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (n * products[i + 1, j + 1] - sums[i] * sums[j]) / (n * n)
    variances, components = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    order = [k for k in np.argsort(-variances, kind="stable") if variances[k] > LEAST_SHARE * total][:most]
    components = components[:, order]
    signs = np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(order))])
    return Whitening(n, tuple(sums), components * signs, variances[order], total)


def whiten(rows: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``rows`` with ``whitened`` coordinates and ``deviation`` in place of the vector and of columns so named.

    ``deviation`` is the exact squared distance of the row's steps from their mean, times n squared.
    """
    others = [c for c in rows.columns if c not in (column, "whitened", "deviation")]
    kept = rows.select(*others, column)
    schema = T.StructType([f for f in kept.schema if f.name != column])
    schema = schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.DecimalType(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whitened, away = fitted.apply(steps(matrix(batch.column(column))))
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            yield (
                batch.drop_columns([column])
                .append_column("whitened", pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())))
                .append_column("deviation", pa.array(map(Decimal, away), pa.decimal128(38, 0)))
            )

    return kept.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, count: int) -> float:
    """The largest entry of the covariance of ``count`` whitened coordinates minus the identity, measured on all rows."""
    if not count:
        return 0.0
    w = F.col("whitened")
    entries = [F.abs(F.avg(w[a] * w[b]) - int(a == b)) for a in range(count) for b in range(a, count)]
    return max(x or 0.0 for x in whitened.agg(*(e.alias(str(k)) for k, e in enumerate(entries))).first())


def whitened_components(vectors: DataFrame, most: int = 8) -> DataFrame:
    """``vectors`` fitted and whitened: one row for each usable row and component, numbered from 1."""
    rows = finite_vectors(vectors)
    fitted = fit_whitening(rows, most)
    count = len(fitted.variances)
    own = {"component", "n", "explained", "identity_error"}
    found = whiten(rows.drop(*own), fitted)
    error = identity_error(found, count)
    shares = F.array(*(F.lit(float(x)) for x in fitted.explained)).cast("array<double>")
    others = [c for c in found.columns if c != "whitened"]
    found = found.select(*others, F.posexplode("whitened").alias("component", "whitened"))
    return found.select(
        *others,
        (F.col("component") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "whitened",
        F.get(shares, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
