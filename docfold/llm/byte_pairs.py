"""Byte-level BPE ids of texts, and texts from ids.

A byte-pair tokenizer first splits a text into pieces (words with the space
before them, numbers, runs of other signs, white space, English contractions)
and then merges bytes within each piece.  Splitting by a regular expression
walks through every text on its own.  Here a whole column is split at once:

* a table gives every character its class;
* each class is a function from the splitter's state before a character to
  its state after it, and composing such functions is associative, so running
  compositions over blocks of characters give the state everywhere;
* state and class say where pieces begin.

The pieces are slices of the column's own bytes.  Each distinct piece is merged
once and remembered.  Every token's end in its text is kept: it says where the
token's bytes go when ids are decoded, and which part of a text a token covers.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

Defined results: null and empty texts have no ids and decode to no bytes; null
ids decode to null; an id that the vocabulary lacks is an error.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docfold.llm.ragged import flat_bytes, ranges, text_slices

#: Text encoded at once inside a task.
SLICE_BYTES = 1 << 20
#: Distinct pieces that a Python worker remembers, and the longest of them; a full memory is emptied.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64

#: Characters with the property White_Space, besides the plain space.
BLANKS = "\t\n\v\f\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Classes of characters. END stands after each text; S, RV, L and E are letters of 's 't 'm 'd, 're 've and 'll.
END, SPACE, BLANK, NUMBER, SIGN, APOSTROPHE, LETTER, S, RV, L, E = range(11)
LETTERS = (LETTER, S, RV, L, E)
# States: what the current piece is. QUOTE is an apostrophe that begins one, QUOTE_RV and QUOTE_L have one more letter;
# SPACES and BLANKS_ are runs of two and more that end in a plain space or another blank.
START, WORD, DIGITS, SIGNS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS_, QUOTE, QUOTE_RV, QUOTE_L = range(11)


def _step(state: int, kind: int) -> tuple[int, bool, bool]:
    """(next state, whether a piece begins at the character before, whether one begins here)."""
    fresh = {END: START, SPACE: ONE_SPACE, BLANK: ONE_BLANK, NUMBER: DIGITS, SIGN: SIGNS, APOSTROPHE: QUOTE}.get(kind, WORD)
    if (state, kind) in {(QUOTE, S), (QUOTE_RV, E), (QUOTE_L, L)}:
        return START, False, False
    if state == QUOTE and kind in (RV, L):
        return (QUOTE_RV if kind == RV else QUOTE_L), False, False  # a contraction or a word: the next letter tells
    if state in (QUOTE_RV, QUOTE_L):
        return (WORD, True, False) if kind in LETTERS else (fresh, True, True)
    if state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS_):
        if kind in (SPACE, BLANK):
            return (SPACES if kind == SPACE else BLANKS_), False, False
        last_apart = state in (SPACES, BLANKS_) and kind != END
        if state in (ONE_SPACE, SPACES) and kind != END:  # the space belongs to what follows
            return (SIGNS if kind == APOSTROPHE else fresh), last_apart, False
        return fresh, last_apart, True
    goes_on = {WORD: LETTERS, DIGITS: (NUMBER,), SIGNS: (SIGN, APOSTROPHE), QUOTE: (SIGN, APOSTROPHE)}.get(state, ())
    return (SIGNS if state == QUOTE else state, False, False) if kind in goes_on else (fresh, False, True)


def character_kinds() -> np.ndarray:
    """LETTER, NUMBER or SIGN for every code point, by the Unicode version of the tokenizer library.

    Python and the regex module have an older and a newer version.  Where they differ, the library is asked: with
    ranks that merge "a" or "1" with any byte, it gives fewer ids to characters that stay together in a piece.
    """
    kinds = {"L": LETTER, "N": NUMBER}
    older = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    newer = np.full(0x110000, SIGN, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for kind, same in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(same, every):
            newer[found.start() : found.end()] = kind
    ranks = {bytes([i]): i for i in range(256)}
    ranks |= {first + bytes([i]): len(ranks) + 256 * k + i for k, first in enumerate((b"a", b"1")) for i in range(256)}
    pairs = tiktoken.Encoding("pairs", pat_str=r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+", mergeable_ranks=ranks, special_tokens={})
    for c in np.flatnonzero(older != newer).tolist():
        size = len(chr(c).encode())
        together = [k for k, first in ((LETTER, "a"), (NUMBER, "1")) if len(pairs.encode_ordinary(first + chr(c))) <= size]
        older[c] = together[0] if together else SIGN
    return older


class Splitter:
    """The character table and all compositions of the classes' functions."""

    def __init__(self) -> None:
        self.kind = character_kinds()
        for kind, chars in ((SPACE, " "), (BLANK, BLANKS), (APOSTROPHE, "'"), (S, "stmd"), (RV, "rv"), (L, "l"), (E, "e")):
            self.kind[list(map(ord, chars))] = kind
        table = [[_step(state, kind) for state in range(11)] for kind in range(11)]
        self.begins = np.array([[here + 2 * before for _, before, here in row] for row in table], np.uint8)
        functions = {tuple(range(11)): 0}  # the identity comes first
        single = [tuple(after for after, _, _ in row) for row in table]
        known = list(functions)
        for f in known:
            for g in single:
                if (both := tuple(g[s] for s in f)) not in functions:
                    functions[both] = len(functions)
                    known.append(both)
        self.single = np.array([functions[f] for f in single], np.uint16)
        self.after = np.array(known, np.uint8)
        self.compose = np.array([[functions[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)

    def running(self, functions: np.ndarray, width: int = 128) -> np.ndarray:
        """Each function composed with all before it: within blocks, side by side, then over the blocks."""
        n = len(functions)
        if n <= 1:
            return functions
        blocks = np.zeros((-(-n // width), width), np.uint16)
        blocks.ravel()[:n] = functions
        across = np.ascontiguousarray(blocks.T)
        for k in range(1, width):
            across[k] = self.compose[across[k - 1], across[k]]
        if len(blocks) > 1:
            across[:, 1:] = self.compose[self.running(across[-1, :-1], width), across[:, 1:]]
        return across.T.ravel()[:n]

    def starts(self, chars: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces begin among ``chars``, with one more place after each text (``ends``) that begins an empty one."""
        kinds = np.insert(self.kind[chars], ends, END)
        states = self.after[self.running(self.single[kinds]), START]
        begins = self.begins[kinds, np.concatenate([[START], states[:-1]]).astype(np.uint8)]
        found = (begins & 1).astype(bool)
        found[:-1] |= begins[1:] > 1
        return np.flatnonzero(found)


@lru_cache(maxsize=1)
def splitter() -> Splitter:
    return Splitter()


def pieces(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all pieces of a text column, number of each text's pieces)."""
    data, _, text_ends = flat_bytes(column)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    sizes = 1 + (chars > 0x7F).astype(np.uint8) + (chars > 0x7FF) + (chars > 0xFFFF)
    byte_ends = np.cumsum(sizes, dtype=np.int64)
    ends = np.searchsorted(byte_ends, text_ends, side="right")
    ends[text_ends == 0] = 0
    starts = splitter().starts(chars, ends)
    marks = ends + np.arange(len(ends))  # places of the ends themselves
    is_end = np.isin(starts, marks, assume_unique=True)
    char = starts - np.searchsorted(marks, starts)
    offsets = np.concatenate([[0], byte_ends])[char[~is_end]]
    counts = np.diff(np.concatenate([[0], np.searchsorted(starts[~is_end], marks)]))
    offsets = np.append(offsets, len(data)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)), counts


class Vocabulary:
    """The tokens' bytes and the merged ids of the pieces met so far."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        # One piece at a time is given to the library, which merges it whole.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        by_id = dict(zip(tokens.values(), tokens))
        self.sizes = np.array([len(by_id.get(i, b"")) for i in range(max(by_id) + 1)], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(by_id[i] for i in sorted(by_id)), np.uint8)
        self.known: dict[str, bytes] = {}

    def _merged(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece), "<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            self.known[piece] = ids
        return ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of each text's ids)."""
        found, per_text = pieces(column)
        coded = found.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        merged = [self.known.get(p) or self._merged(p) for p in coded.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        own = coded.indices.to_numpy(zero_copy_only=False)
        ids = np.frombuffer(b"".join(merged), "<u4")[ranges((np.cumsum(lengths) - lengths)[own], lengths[own])]
        before = np.concatenate([[0], np.cumsum(lengths[own])])
        return ids, np.diff(before[np.concatenate([[0], np.cumsum(per_text)])])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token's bytes end when all ids are written in a row."""
        if len(ids) and (int(ids.max()) >= len(self.sizes) or not self.sizes[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        return np.cumsum(self.sizes[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, each token's up to its end."""
        return self.bytes[ranges(self.begins[ids], np.diff(ends, prepend=0))]


@lru_cache(maxsize=1)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Flat values as one binary cell per text."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def _up_to(ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The running total ``ends`` after each text's last token."""
    return np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]


def encode_texts(
    docs: DataFrame, ranks: bytes, column: str = "text", outputs: Sequence[str] = ("token_ids", "token_ends")
) -> DataFrame:
    """``docs`` with binary columns in place of any that have their names.

    ``token_ids`` are little-endian unsigned 32-bit ids, ``token_ends`` the
    bytes of the text up to each token's end, in the same format, and
    ``decoded``, if asked for, the bytes that the ids spell.  ``ranks`` is the
    content of a file with a token in base64 and its id on each line.
    """
    kept = docs.drop(*outputs)
    schema = T.StructType(list(kept.schema))
    for name in outputs:
        schema = schema.add(name, T.BinaryType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            for rows in text_slices(batch, column, SLICE_BYTES):
                ids, counts = words.encode(rows.column(column))
                ends = words.ends(ids)
                cuts = _up_to(ends, counts)
                made = {
                    "token_ids": lambda: _lists(ids, counts),
                    "token_ends": lambda: _lists((ends - np.repeat(cuts[:-1], counts)).astype("<u4"), counts),
                    "decoded": lambda: _lists(words.decode(ids, ends), np.diff(cuts)),
                }
                for name in outputs:
                    rows = rows.append_column(name, made[name]())
                yield rows

    return kept.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: bytes, column: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids spell as ``name``."""
    kept = encoded.drop(name)
    schema = T.StructType(list(kept.schema)).add(name, T.BinaryType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            for rows in text_slices(batch, column, SLICE_BYTES):
                cells = rows.column(column)
                counts = pc.fill_null(pc.binary_length(cells), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 4
                ids = np.frombuffer(b"".join(x for x in cells.to_pylist() if x), "<u4")
                ends = words.ends(ids)
                spelled = _lists(words.decode(ids, ends), np.diff(_up_to(ends, counts)))
                yield rows.append_column(name, pc.if_else(cells.is_valid(), spelled, pa.scalar(None, pa.binary())))

    return kept.mapInArrow(decode, schema)
