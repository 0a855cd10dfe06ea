"""Byte-pair ids against the tokenizer library (texts made up for the tests)."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from docfold.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def odd_texts(n: int) -> list:
    draw = random.Random(1)
    parts = ["'", "s", "t", "r", "e", "v", "l", "m", "d", " ", " ", "\n", "\t", "a", "B", "1", "٣", "!", "-", "é", "漢", "　", "😀", "'re", "\x1c", "\0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(n)]
    return [*texts, None, "", "x" * 50_000, " " * 5_000, "'" * 999, texts[0], texts[0]]


def test_ids_equal_the_librarys(ranks, library):
    texts = odd_texts(50_000)
    ids, counts = byte_pairs.vocabulary(ranks).encode(pa.array(texts))
    found = np.split(ids, np.cumsum(counts)[:-1])
    assert all(f.tolist() == library.encode_ordinary(x or "") for f, x in zip(found, texts))


def test_every_character_has_the_librarys_class(library):
    # Ranks in which a sign and the first byte of the next character merge, if they are in one piece.
    ranks = {bytes([i]): i for i in range(256)}
    ranks |= {f.encode() + bytes([i]): 256 * (k + 1) + i for k, f in enumerate("a1!") for i in range(256)}
    pairs = tiktoken.Encoding("pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    kinds = byte_pairs.splitter().kind
    for c in [*range(0xD800), *range(0xE000, 0x110000)]:
        together = [len(pairs.encode_ordinary(f + chr(c))) <= len(chr(c).encode()) for f in "a1!"]
        k = kinds[c]
        assert together == [k in byte_pairs.LETTERS, k == byte_pairs.NUMBER, k in (byte_pairs.SIGN, byte_pairs.APOSTROPHE)], hex(c)


def test_tables_are_encoded_and_decoded(spark, ranks, library):
    texts = odd_texts(300) + ["word " * 900_000]
    rows = [(i, x, "t", "d") for i, x in enumerate(texts)] + [(None, "no id", "t", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded string").repartition(3)
    encoded = byte_pairs.encode_texts(docs, ranks)
    decoded = byte_pairs.decode_ids(encoded, ranks).collect()
    assert len(decoded) == len(rows)
    for r in decoded:
        text = (r.text or "").encode()
        assert r.decoded == text
        ids, ends = np.frombuffer(r.token_ids, "<u4"), np.frombuffer(r.token_ends, "<u4")
        assert len(ids) == len(ends) and (not len(ends) or ends[-1] == len(text))
        if 0 < len(ids) < 100:  # a token's bytes are those between the ends
            k = len(ids) // 2
            assert library.decode_single_token_bytes(int(ids[k])) == text[(ends[k - 1] if k else 0) : ends[k]]
    assert byte_pairs.encode_texts(docs.filter("false"), ranks).count() == 0
