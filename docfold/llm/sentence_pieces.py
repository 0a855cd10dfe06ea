"""Sampled SentencePiece segmentations and their lossless decoding.

A model trained on one fixed segmentation per word learns little about a
word's parts.  ``encode_sampled`` draws a segmentation of every word from the
distribution that the pieces' scores imply: a forward pass sums the weights of
all segmentations up to each character, and a backward pass draws pieces from
the end of the word with exactly those weights.  The random numbers are a hash
of the row's key and the place in its text, so a rerun, another partitioning
or a retried task draws the same pieces.

A unit of the lattice is a space with the characters up to the next space; no
piece spans two units.  Characters without a piece of their own become their
UTF-8 bytes, as does a literal U+2581, so decoding gives back every text.

Defined results: null and empty texts have no pieces and decode to the empty
text; rows with the same key and text get the same pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.llm.columns import free_name
from docfold.llm.ragged import ranges, text_slices, texts

SPACE = 0x2581
#: Stands for a character that no piece may match.
NO_MATCH = 0x110000
#: Characters of distinct units whose lattices are held at once.
LATTICE_CHARS = 1 << 17
#: Pieces decoded at once.
SLICE_PIECES = 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A model's pieces as a character trie, with log weights and bytes.

    Byte-pair models score a piece by its merge rank; the weight falls with
    the rank as word frequencies do (Zipf's law).
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(n)]
        scores = np.array([sp.get_score(i) for i in range(n)])
        ranked = bool((scores == np.round(scores)).all())
        self.weights = -np.log(2 - np.maximum(scores, -n)) if ranked else scores
        self.lowest = float(self.weights.min())
        self.first_byte = next(i for i in range(n) if sp.is_byte(i))
        self.bytes = [
            b"" if sp.is_control(i) or sp.is_unknown(i)
            else bytes([i - self.first_byte]) if sp.is_byte(i)
            else x.replace("▁", " ").encode()
            for i, x in enumerate(names)
        ]
        self.byte_lengths = np.array([len(x) for x in self.bytes])
        self.byte_starts = np.cumsum(self.byte_lengths) - self.byte_lengths
        self.all_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)

        steps: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for i, x in enumerate(names):
            if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or not x or (len(x) > 1 and scores[i] < -n):
                continue
            state = 0
            for char in map(ord, x):
                state = steps.setdefault((state, char), len(steps) + 1)
            ends[state] = i
        keys = np.array([s << 21 | c for s, c in steps], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.next = keys[order], np.array(list(steps.values()))[order]
        self.piece_at = np.full(len(steps) + 1, -1)
        self.piece_at[list(ends)] = list(ends.values())

    def matches(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, piece) of every piece found in units of ``chars``; ``ends`` is each character's unit end."""
        at, state = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64)
        found, length = [], 0
        while len(at):
            key = state << 21 | chars[at + length]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[slot] == key
            at, state = at[hit], self.next[slot[hit]]
            length += 1
            piece = self.piece_at[state]
            whole = piece >= 0
            found.append((at[whole], np.full(int(whole.sum()), length), piece[whole]))
            inside = at + length < ends[at]
            at, state = at[inside], state[inside]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


class Lattice:
    """All segmentations of distinct units, ready for drawing from the end."""

    def __init__(self, pieces: Pieces, units: pa.LargeStringArray) -> None:
        lengths = pc.utf8_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.frombuffer("".join(units.to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
        inner = np.where(text == SPACE, NO_MATCH, text)
        at = np.cumsum(lengths) - lengths
        chars, literal = np.insert(inner, at, SPACE), np.insert(text, at, SPACE)
        sizes = lengths + 1
        self.first = np.cumsum(sizes) - sizes  # a unit's first character, and its node before it
        self.last = self.first + sizes
        unit_of = np.repeat(np.arange(len(sizes)), sizes)
        start, length, piece = pieces.matches(chars, self.last[unit_of])
        weight = pieces.weights[piece]
        bare = np.ones(len(chars), dtype=bool)
        bare[start[length == 1]] = False
        bare = np.flatnonzero(bare)  # become bytes: coded as their code point after all pieces
        n = len(pieces.weights)
        start, length = np.concatenate([start, bare]), np.concatenate([length, np.ones(len(bare), np.int64)])
        self.code = np.concatenate([piece, n + literal[bare]])
        weight = np.concatenate([weight, np.full(len(bare), pieces.lowest - 1)])

        # Edges in order of their end's distance from the unit's start: a node is summed before it is used.
        unit = unit_of[start]
        depth = start + length - self.first[unit]
        order = np.argsort(depth * (len(chars) + len(sizes)) + start + length + unit, kind="stable")
        self.begin = (start + unit)[order]  # nodes: one more than characters in each unit
        end, depth = (start + length + unit)[order], depth[order]
        self.code, weight = self.code[order], weight[order]
        self.first, self.last = self.first + np.arange(len(sizes)), self.last + np.arange(len(sizes))
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        steps = np.searchsorted(depth[heads], np.arange(1, (depth[-1] if len(depth) else 0) + 2))
        total = np.zeros(len(chars) + len(sizes))
        share = np.empty(len(end))
        bounds = np.append(heads, len(end))
        for lo, hi in zip(steps, steps[1:]):
            a, b = bounds[lo], bounds[hi]
            value = total[self.begin[a:b]] + weight[a:b]
            cuts, size = bounds[lo:hi] - a, np.diff(bounds[lo : hi + 1])
            most = np.maximum.reduceat(value, cuts)
            value = np.exp(value - np.repeat(most, size))
            whole = np.add.reduceat(value, cuts)
            total[end[bounds[lo:hi]]] = most + np.log(whole)
            share[a:b] = value / np.repeat(whole, size)
        # Share up to each edge of its node, added up within the node: the same whatever else is in the batch.
        self.reach, place = share, np.arange(len(end)) - np.repeat(heads, np.diff(bounds))
        later = np.flatnonzero(place)
        for k in range(1, int(place.max(initial=0)) + 1):
            at = later[place[later] == k]
            self.reach[at] += self.reach[at - 1]
        self.reach[bounds[1:] - 1] = 2
        self.head = np.zeros(len(total), dtype=np.int64)
        self.head[end[heads]] = heads

    def draw(self, units: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation for each listed unit: (codes in text order, their number for each)."""
        node, first = self.last[units], self.first[units]
        active, steps = np.arange(len(units)), []
        while len(active):
            drawn, edge = uniform(seeds[active], len(steps)), self.head[node]
            beyond = np.flatnonzero(self.reach[edge] <= drawn)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[self.reach[edge[beyond]] <= drawn[beyond]]
            steps.append((active, self.code[edge]))
            node = self.begin[edge]
            more = node > first
            active, node, first = active[more], node[more], first[more]
        counts = np.bincount(np.concatenate([a for a, _ in steps]), minlength=len(units)) if steps else np.zeros(0, np.int64)
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
        for k, (who, code) in enumerate(steps):
            out[ends[who] - 1 - k] = code
        return out, counts


def draw_units(pieces: Pieces, units: pa.Array, used: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A segmentation for each place where one of the distinct ``units`` is ``used``: (codes in text order, their number).

    Units get their lattices in groups of LATTICE_CHARS characters, so that memory does not grow with their number.
    """
    size = pc.utf8_length(units).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    group = np.cumsum(size) // LATTICE_CHARS
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(units)]
    if len(bounds) == 2:
        return Lattice(pieces, units).draw(used, seeds)
    counts, parts = np.zeros(len(used), np.int64), []
    order = np.argsort(used, kind="stable")
    cuts = np.searchsorted(used[order], bounds)
    for first, end, a, b in zip(bounds, bounds[1:], cuts, cuts[1:]):
        at = np.sort(order[a:b])
        codes, counts[at] = Lattice(pieces, units.slice(first, end - first)).draw(used[at] - first, seeds[at])
        parts.append((at, codes.astype(np.int32)))
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]), np.int64)
    for at, codes in parts:
        out[ranges(ends[at] - counts[at], counts[at])] = codes
    return out, counts


def uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on nothing but the seeds and the step."""
    x = seeds + np.uint64(int(_GOLDEN) * (step + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) / (1 << 52)


def sample_ids(pieces: Pieces, column: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids of all texts, number of each text's ids), drawn with one seed per text."""
    column = texts(column)
    lists = pc.split_pattern(column, " ")
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    per_text = np.diff(offsets)
    place = ranges(np.zeros(len(per_text), np.int64), per_text).astype(np.uint64)
    own = np.repeat(seeds.view(np.uint64), per_text) + place * np.uint64(0xD1342543DE82EF95)
    codes, counts = draw_units(pieces, coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), own)
    counts = np.diff(np.concatenate([[0], np.cumsum(counts)])[offsets])
    n = len(pieces.weights)
    if len(other := np.flatnonzero(codes >= n)):
        spelled = [chr(c - n).encode("utf-8") for c in codes[other].tolist()]
        sizes = np.ones(len(codes), dtype=np.int64)
        sizes[other] = [len(x) for x in spelled]
        text_of = np.repeat(np.arange(len(counts)), counts)
        codes, wide = np.repeat(codes, sizes), np.repeat(codes >= n, sizes)
        codes[wide] = np.frombuffer(b"".join(spelled), np.uint8) + np.int64(pieces.first_byte)
        counts = np.bincount(text_of, weights=sizes, minlength=len(counts)).astype(np.int64)
    empty = pc.equal(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        codes, counts = codes[~np.repeat(empty, counts)], np.where(empty, 0, counts)
    return codes.astype(np.int32), counts


def join_ids(pieces: Pieces, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts that lists of piece ids spell."""
    ends = np.cumsum(counts)
    group = ends // SLICE_PIECES
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(counts)]
    at = np.concatenate([[0], ends])[bounds]
    parts = [_join_some(pieces, ids[i:j], counts[a:b]) for a, b, i, j in zip(bounds, bounds[1:], at, at[1:])]
    return pa.concat_arrays(parts)


def _join_some(pieces: Pieces, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    sizes = pieces.byte_lengths[ids]
    data = pieces.all_bytes[ranges(pieces.byte_starts[ids], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    starts = ends[:-1]
    first = starts[counts > 0]  # the space before the first word is not part of the text
    keep = np.ones(len(data), dtype=bool)
    keep[first] = False
    offsets = ends - np.concatenate([[0], np.cumsum(counts > 0)])
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep]))


def encode_sampled(
    docs: DataFrame, model: bytes, key: str | Column = "doc_id", seed: int = 0, lossless: str | None = None
) -> DataFrame:
    """``docs`` with a column ``pieces``: one sampled segmentation of ``text`` per row, seeded by ``key``.

    ``lossless`` names a further column: whether the pieces, decoded, give back the text.
    """
    docs = docs.drop("pieces", *filter(None, [lossless]))
    schema = T.StructType(list(docs.schema)).add("pieces", T.ArrayType(T.IntegerType()))
    if lossless:
        schema = schema.add(lossless, T.BooleanType())
    own = free_name(docs, "seed")
    key = F.col(key) if isinstance(key, str) else key
    seeded = docs.withColumn(own, F.xxhash64(F.lit(seed), key))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                seeds = rows.column(own).to_numpy(zero_copy_only=False)
                ids, counts = sample_ids(pieces, rows.column("text"), seeds)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                out = rows.drop_columns([own])
                out = out.append_column("pieces", pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
                if lossless:
                    out = out.append_column(lossless, pc.equal(join_ids(pieces, ids, counts), texts(rows.column("text"))))
                yield out

    return seeded.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``pieces`` spell (null pieces read as none)."""
    schema = T.StructType([f for f in encoded.schema if f.name != column]).add(column, T.StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            lists = batch.column("pieces")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            yield batch.append_column(column, join_ids(pieces, ids, counts).cast(pa.string()))

    return encoded.drop(column).mapInArrow(decode, schema)
