"""Numpy helpers for lists of different lengths stored in one flat array."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task; larger Arrow batches are cut into slices.
SLICE_BYTES = 4 << 20


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + length - 1`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of ``column`` (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def texts(column: pa.Array) -> pa.LargeStringArray:
    """A text column without nulls (null reads as empty) and with 64-bit offsets."""
    return pc.fill_null(column, "").cast(pa.large_string())


def seed_of(*parts: object) -> int:
    """A 64-bit seed that depends on nothing but ``parts``."""
    return int.from_bytes(hashlib.blake2b("\x1f".join(map(str, parts)).encode(), digest_size=8).digest(), "little")


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number with its bits spread over all places."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        powers = np.full(max(n, SLICE_BYTES), base, np.uint64)
        powers[0] = 1
        _powers[base] = np.cumprod(powers)
    return _powers[base][:n]


class StretchHash:
    """A 64-bit hash of any stretch of ``data``, after one pass over it.

    The pass adds up ``value * base ** place``; a stretch's hash is the
    difference of two sums, shifted back to place 0 by the base's inverse.
    """

    def __init__(self, data: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        if data.dtype == np.uint8:
            values = mixed(np.arange(77, 333, dtype=np.uint64) * np.uint64(base))[data]
        else:
            values = mixed((data.astype(np.uint64) + np.uint64(77)) * np.uint64(base))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _powers_of(base, len(data)), out=self.sums[1:])
        self.back = _powers_of(pow(base, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def without(self, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The hashes of stretches with the value ``at`` one place left out."""
        after = (self.sums[ends] - self.sums[at + 1]) * self.back[min(1, len(self.back) - 1)]
        return mixed((self.sums[at] - self.sums[starts] + after) * self.back[starts])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all bytes of a text column, first byte of each text, end of each text)."""
    column = texts(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """The columns of sorted number batches, cut so that rows with equal first ``keys`` columns stay together."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        own = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = own if held is None else [np.concatenate(x) for x in zip(held, own)]
        if not len(held[0]):
            continue
        other = np.flatnonzero(np.logical_or.reduce([x != x[-1] for x in held[:keys]]))
        if len(other):
            cut = int(other[-1]) + 1
            yield [x[:cut] for x in held]
            held = [x[cut:] for x in held]
    if held is not None and len(held[0]):
        yield held
