"""Sampled segmentations: how often each is drawn, groups of lattices, repeated documents (texts made up for the tests)."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from docfold.llm import sentence_pieces


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return sentence_pieces.load_pieces(file.read())


def segmentations(pieces, text: str) -> dict[tuple, float]:
    """Every way to spell " " + text in pieces, with its weight."""
    spelled = {x.decode(): i for i, x in enumerate(pieces.bytes) if i >= pieces.first_byte + 256 and len(x) < 9 and x.isascii()}
    ways = {0: {(): 1.0}}
    text = " " + text
    for end in range(1, len(text) + 1):
        ways[end] = {
            (*way, spelled[text[a:end]]): share * np.exp(pieces.weights[spelled[text[a:end]]])
            for a in range(end) if text[a:end] in spelled for way, share in ways[a].items()
        }
    return ways[len(text)]


def test_segmentations_are_drawn_by_their_weights(pieces):
    n = 60_000
    ids, counts = sentence_pieces.sample_ids(pieces, pa.array(["tests"] * n), np.arange(n))
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    ways = segmentations(pieces, "tests")
    whole = sum(ways.values())
    assert len(ways) > 8 and set(drawn) <= set(ways)
    for way, weight in ways.items():
        share = weight / whole
        assert abs(drawn[way] / n - share) < 5 * np.sqrt(share / n) + 1e-4


def test_groups_of_lattices_draw_the_same_pieces(pieces, monkeypatch):
    texts = pa.array(["one two  three two", "", None, "ümlaut one " * 40, "漢字▁ x", "z" * 300, "one two  three two"])
    seeds = np.arange(len(texts))
    whole = sentence_pieces.sample_ids(pieces, texts, seeds)
    monkeypatch.setattr(sentence_pieces, "LATTICE_CHARS", 7)
    monkeypatch.setattr(sentence_pieces, "SLICE_PIECES", 5)
    parts = sentence_pieces.sample_ids(pieces, texts, seeds)
    assert all((a == b).all() for a, b in zip(whole, parts))
    assert sentence_pieces.join_ids(pieces, *parts).to_pylist() == [x or "" for x in texts.to_pylist()]


def test_repeated_documents_get_segmentations_of_their_own(spark):
    text = "some words that can be cut in many ways " * 5
    docs = spark.createDataFrame([(1, text, "a", 7), (1, text, "a", 7), (None, None, None, 8)], "doc_id long, text string, source string, seed int")
    found = corpus_pipeline.encode_pieces(spark, docs, "").collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "source", "seed", "pieces", "lossless"}
    assert all(r.lossless for r in found) and len(found) == 3
    assert len({tuple(r.pieces) for r in found if r.doc_id}) == 2
