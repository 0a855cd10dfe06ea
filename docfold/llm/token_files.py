"""Token-id files with random access to any token.

A corpus is tokenized once and stored as *segments* of consecutive documents
in document order.  A segment keeps its ids as directly addressable codes:
every id is cut into chunks of 8, 8 and 16 bits.  Level 0 has the lowest
chunk of every id and a bitmap saying which ids continue; the next level has
a chunk for those only, and so on.  A rank directory (set bits before every
512th position) finds an id's place in the next level by counting at most
512 bits, so token *i* is read without decoding its neighbours.

Segments are rows of a Parquet folder: any storage Spark can write to holds
them, and a lost task is simply written again.

Defined results: a null text is an empty document (only its end id); documents
with the same id stand side by side, ordered by a hash of their text; null ids
come first; an empty table gives an empty folder of segments.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.ragged import ranges, text_slices, texts

#: Bits of each level's chunks; together they hold any 32-bit id.
LEVEL_BITS = (8, 8, 16)
RANK_EVERY = 512
#: A segment is closed once it has this many tokens.
SEGMENT_TOKENS = 1 << 19
#: Pieces of words whose ids a Python worker remembers; a full memory is emptied.
REMEMBERED_PIECES = 500_000
#: The letter that a byte-level vocabulary has for each byte: itself if it prints, else the next one from 256 on.
_PRINTS = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _PRINTS]
BYTE_LETTERS = "".join(chr(b if b in _PRINTS else 256 + _HIDDEN.index(b)) for b in range(256)).replace("\u010a", "\n")

SEGMENTS = (
    "part int, segment int, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "chunks array<binary>, continues array<binary>, ranks array<binary>"
)


# Codes


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Ids as chunk levels, each with its continuation bitmap and rank directory."""
    rest = np.asarray(ids, dtype=np.uint32)
    out: dict[str, list[bytes]] = {"chunks": [], "continues": [], "ranks": []}
    for bits in LEVEL_BITS:
        out["chunks"].append((rest & np.uint32((1 << bits) - 1)).astype(f"<u{bits // 8}").tobytes())
        rest = rest >> np.uint32(bits)
        more = rest > 0
        bitmap = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(more) // RANK_EVERY) * RANK_EVERY, dtype=np.uint32)
        padded[: len(more)] = more
        before = np.concatenate([[0], np.cumsum(padded.reshape(-1, RANK_EVERY).sum(axis=1))])
        out["continues"].append(bitmap.tobytes())
        out["ranks"].append(before.astype("<u4").tobytes())
        rest = rest[more]
    return out


def token_at(chunks: list[bytes], continues: list[bytes], ranks: list[bytes], i: int) -> int:
    """Token ``i`` of a segment, read directly."""
    value, shift = 0, 0
    for bits, level, bitmap, before in zip(LEVEL_BITS, chunks, continues, ranks):
        width = bits // 8
        value |= int.from_bytes(level[i * width : (i + 1) * width], "little") << shift
        shift += bits
        if not bitmap[i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_EVERY
        start = int.from_bytes(before[block * 4 : block * 4 + 4], "little")
        own = int.from_bytes(bitmap[block * RANK_EVERY // 8 : (i >> 3) + 1], "little")
        i = start + (own & ((1 << (i - block * RANK_EVERY)) - 1)).bit_count()
    return value


def unpack(chunks: list[bytes], continues: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    values: np.ndarray | None = None
    for k in reversed(range(len(LEVEL_BITS))):
        level = np.frombuffer(chunks[k], dtype=f"<u{LEVEL_BITS[k] // 8}").astype(np.uint32)
        if values is not None and len(values):
            more = np.unpackbits(np.frombuffer(continues[k], np.uint8), count=len(level), bitorder="little")
            level[more.astype(bool)] |= values << np.uint32(LEVEL_BITS[k])
        values = level
    return values


# Tokenizing


class WordIds:
    """Ids of texts, from a memory of the pieces of words met so far.

    A byte-pair tokenizer merges nothing across the pieces its own pattern
    finds, and that pattern never joins characters over a space.  So a text's
    ids are those of its space-separated words in a row: Arrow splits whole
    columns and numbers the distinct words, and each distinct piece of these is
    merged once for as long as it is remembered.  Tokenizers that prepare text
    in another way than NFC, lower case and a split pattern, and texts that
    spell out one of the tokenizer's special tokens, go through the tokenizer's
    own encoder.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        described = json.loads(tokenizer_json)
        steps = [x["type"] for x in (described["normalizer"] or {}).get("normalizers", [])]
        splits = (described["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.pattern = None
        if steps == ["NFC", "Replace", "Lowercase"] and [x.get("type") for x in splits] == ["Split", "ByteLevel"]:
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"] + "|\n")
        self.special = "|".join(re.escape(x["content"]) for x in described["added_tokens"]) or "$^"
        self.forget()

    def forget(self) -> None:
        self.known = {"\n": 0}  # stands between two words and has no ids
        self.ids, self.starts = array("I"), array("q", [0, 0])

    def remember(self, pieces: list[str], found: Iterable[list[int]]) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        for ids in found:
            self.ids.extend(ids)
            self.starts.append(len(self.ids))

    def of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids of each word)."""
        # Other white space and control characters are left to the tokenizer.
        others = [k for k, w in enumerate(words) if not w.isprintable()]
        plain = words.copy() if others else words
        for k in others:
            plain[k] = ""
        # Capital sigma has two small forms by place; the tokenizer always takes the first.
        clean = unicodedata.normalize("NFC", "\n".join(plain)).replace("\u03a3", "\u03c3").lower()
        pieces = self.pattern.findall(clean)
        if new := list(set(pieces).difference(self.known)):
            letters = codecs.charmap_decode("\n".join(new).encode(), "strict", BYTE_LETTERS)[0].split("\n")
            merge = self.tokenizer.model.tokenize
            self.remember(new, ([t.id for t in merge(x)] for x in letters))
        slots = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        if others:
            if new := list({words[k] for k in others}.difference(self.known)):
                self.remember(new, (self.tokenizer.encode(w, add_special_tokens=False).ids for w in new))
            places = np.append(np.flatnonzero(slots == 0), len(slots))[others]
            slots = np.insert(slots, places, [self.known[words[k]] for k in others])
        starts = np.array(self.starts)
        lengths = np.diff(starts)[slots]
        before = np.append(0, np.cumsum(lengths))
        cuts = before[np.concatenate([[0], np.flatnonzero(slots == 0), [len(slots)]])]
        return np.array(self.ids, np.uint32)[ranges(starts[slots], lengths)], np.diff(cuts)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids of each text)."""
        column = texts(column)
        by_library = pc.match_substring_regex(column, self.special).to_numpy(zero_copy_only=False)
        if self.pattern is None:
            by_library[:] = True
        cuts = [0, *(np.flatnonzero(np.diff(by_library)) + 1).tolist(), len(column)]
        runs = [self._encode_run(column.slice(a, b - a), by_library[a]) for a, b in zip(cuts, cuts[1:]) if b > a]
        return np.concatenate([x for x, _ in runs]), np.concatenate([n for _, n in runs])

    def _encode_run(self, column: pa.Array, by_library: bool) -> tuple[np.ndarray, np.ndarray]:
        if by_library:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(column.to_pylist(), add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)
        lists = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        ids, sizes = self.of_words(words)
        at = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[at]
        before = np.append(0, np.cumsum(lengths))
        offsets = lists.offsets.to_numpy()
        return ids[ranges((np.cumsum(sizes) - sizes)[at], lengths)], np.diff(before[offsets - offsets[0]])


_tokenizers: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's tokenizer; its memory lasts from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordIds(tokenizer_json)
    return _tokenizers[key]


def _segment_writer(tokenizer_json: str, end_id: int) -> Callable:
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, docs, counts, part, number = word_ids(tokenizer_json), [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "segment": number, "n_tokens": len(ids), "doc_ids": sum(docs, []),
                   "doc_tokens": np.concatenate(counts).tolist(), **pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                            *((x, pa.list_(pa.binary())) for x in ("chunks", "continues", "ranks"))])
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, lengths = encoder.encode(rows.column("text"))
                held.append(np.insert(ids, np.cumsum(lengths), end_id))
                counts.append(lengths + 1)
                docs.append(rows.column("doc_id").to_pylist())
                part = rows.column("part")[0].as_py()
                if sum(map(len, held)) >= SEGMENT_TOKENS:
                    yield close()
                    held, docs, counts, number = [], [], [], number + 1
        if held:
            yield close()

    return segments


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text) and write segments in ascending doc_id order to a new ``folder``."""
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    ordered.mapInArrow(_segment_writer(tokenizer_json, end_id), SEGMENTS).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, summary: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ``summary`` of its ids as ``name``.

    ``start`` counts the tokens of all documents before it.  Starts come from
    the sizes of the segments, added up first within each written part and
    then over the parts, so no task sees more than one row per part.
    """
    stored = spark.read.schema(SEGMENTS).parquet(folder)

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["chunks"], row["continues"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "inside": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    name: pa.array([summary(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    found = stored.mapInArrow(per_document, f"part int, segment int, doc_id long, inside long, n_tokens long, {name} long")
    sizes = stored.select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inner = Window.partitionBy("part").orderBy("segment")
    bases = sizes.join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.sum("n_tokens").over(inner) - F.col("n_tokens")).alias("base")
    )
    return found.join(bases, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", name
    )


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
