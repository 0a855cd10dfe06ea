"""Operators on documents against plain single-machine versions."""

import collections
import random
import re
import zlib

import numpy as np
import pytest

from docfold.llm import fingerprints, languages, lines, mixing, near_duplicates, passages, sentence_pieces, token_files
from docfold.llm.queries import tokenizer_file
from pyspark.sql import functions as F
from tests.llm.rows import documents, frame, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_token_files_give_back_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    rows = documents() + [(500, "It's 42 İ é <|endoftext|> 中文\x1c a b", None, None), (500, "tie", None, None)]
    model = tokenizer_file("word_bpe_49k.json").decode()
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(frame(spark, rows), model, folder, end_id=2)
    got = token_files.read_tokens(spark, folder, token_files.ids_crc32, "crc").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(model), 0
    want = {(i, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for i, t, _, _ in rows}
    assert {(r.doc_id, r.crc) for r in got} == want
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    for r in got:
        assert r.start == start
        start += r.n_tokens


def test_any_token_is_read_directly():
    draw = np.random.default_rng(0)
    ids = (draw.integers(0, 1 << 32, 3000) >> draw.integers(0, 32, 3000)).astype(np.uint32)
    packed = token_files.pack(ids)
    assert [token_files.token_at(*packed.values(), i) for i in range(3000)] == ids.tolist()
    assert (token_files.unpack(packed["chunks"], packed["continues"]) == ids).all()


def test_sampled_pieces_decode_to_the_text_and_repeat(spark):
    rows = documents(40) + [(900, "▁x  ▁\n\U0001f642\x00", None, None)]
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_sampled(frame(spark, rows), model)
    decoded = {r.doc_id: r for r in sentence_pieces.decode_pieces(encoded, model).collect()}
    assert {k: r.decoded for k, r in decoded.items()} == {r[0]: r[1] or "" for r in rows}
    again = sentence_pieces.encode_sampled(frame(spark, rows).repartition(1), model).collect()
    assert all(decoded[r.doc_id].pieces == r.pieces for r in again)


def _groups(rows, size):
    """Brute force: all pairs of shingle sets, components by their least id."""
    sets = []
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}))
    root = {i: i for i, _ in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


@pytest.mark.parametrize("region", [2048, 12])
def test_near_duplicates_are_those_of_all_pairs(spark, monkeypatch, region):
    monkeypatch.setattr(near_duplicates, "REGION", region)
    rows = documents(200)
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_variants_of_one_template_are_one_group(spark):
    draw = random.Random(6)
    template, rows = words(draw, 400, "abcdefghijk").split(" "), []
    for i in range(4 * near_duplicates.REGION):
        at = draw.randrange(400)
        rows.append((i, " ".join([*template[:at], f"w{i}", *template[at + 1 :]]), None, None))
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), words=4).collect()
    assert {r.component_id for r in found} == {0}  # any two of them share over 95%


@pytest.mark.parametrize(("region", "n"), [(2048, 500), (50, 300)])
def test_near_duplicates_among_many_that_are_almost_alike(spark, monkeypatch, region, n):
    monkeypatch.setattr(near_duplicates, "REGION", region)
    draw = random.Random(7)
    template, rows = words(draw, 300, "abcdefghijk").split(" "), []
    for i in range(n):
        text = list(template)
        for at in draw.sample(range(0, 300, 6), 6):
            text[at] = f"w{i}"
        rows.append((i, " ".join(text), None, None))
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, 4)


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    letters = {"xx": "aeiklmn", "yy": "orstuvé", "zz": "bcdgikz"}
    rows = [(i, words(draw, draw.randint(5, 60), letters[k]), k, None) for i, k in enumerate(["xx", "yy", "zz"] * 60)]
    model = languages.learn_languages(frame(spark, rows[:90]))
    odd = [(900, None, None, None), (901, "", None, None), (902, "12 ! 3", None, None)]
    found = languages.with_language(frame(spark, rows[90:] + odd), model).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)


def test_fingerprints_estimate_likeness(spark):
    draw = random.Random(3)
    text = words(draw, 600, "abcdefghijk").split(" ")
    rows = [(3, " ".join(text), None, None), (2, " ".join(text[:300] + words(draw, 300).split(" ")), None, None), (1, None, None, None)]
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(frame(spark, rows)).collect()}
    assert abs(found[3].near_next - 1 / 3) < 0.15
    assert found[2].near_next == 0 and found[1].fingerprint == "" and found[1].n_chars == 0
    parts = frame(spark, [(1, " ".join(text[:320]), None, None), (1, " ".join(text[316:]), None, None), (2, " ".join(text), None, None)])
    merged = fingerprints.merged_by(fingerprints.with_sketch(parts, "text", "s"), ["doc_id"], "s").collect()
    assert merged[0].s == merged[1].s


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, words(draw, draw.randint(0, 900)), None, draw.choice(["a", "b", "b", None])) for i in range(300)]
    rows += [(1000, None, None, "a"), rows[7], rows[7]]
    docs = frame(spark, rows)
    found = mixing.mixed_totals(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r["size"] for r in found)
    totals = collections.defaultdict(int)
    for r in found:
        totals[r.source_size, r.target] += r.taken
    assert sum(t for _, t in totals) == pytest.approx(1.5 * sum(s for s, _ in totals))
    assert all(abs(taken / target - 1) < 0.02 for (_, target), taken in totals.items())
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len((r.text or "").split()) for r in mixed) == sum(totals.values())


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_edit_distance_within_a_band():
    draw = random.Random(2)
    for _ in range(4000):
        a, b = ("".join(draw.choice("ab") for _ in range(draw.randint(0, 8))) for _ in range(2))
        for edits in (1, 2, 3):
            assert lines.within_edits(a, b, edits) == (_edits(a, b) <= edits)


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_within_edits_stay_once(spark, edits):
    draw = random.Random(8)
    base = [words(draw, 9) + " end of line" for _ in range(12)]

    def changed(line):
        for _ in range(draw.choice([0, 0, 1, 2])):
            k = draw.randrange(len(line))
            line = line[:k] + draw.choice(["", "q", line[k] + "z"]) + line[k + 1 :]
        return line

    rows = [(i, "\n".join(changed(draw.choice(base)) for _ in range(draw.randint(0, 5))), None, None) for i in range(40)]
    every = [(i, n, x.strip()) for i, t, *_ in rows for n, x in enumerate(t.split("\n")) if len(x.strip()) >= lines.SHORTEST]
    root = {x: x for _, _, x in every}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if _edits(a, b) <= edits:
                root[top(a)] = top(b)
    seen, gone = set(), set()
    for i, n, x in every:
        gone |= {(i, n)} if top(x) in seen else set()
        seen.add(top(x))
    want = {i: "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone) for i, t, *_ in rows}
    odd = [(900, None, None, None)]
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(frame(spark, rows + odd), edits).collect()}
    assert found == want | {900: None}


@pytest.mark.parametrize("limit", [20_000, 10])
def test_passages_go_where_their_bytes_repeat(spark, monkeypatch, limit):
    monkeypatch.setattr(passages, "GROUP_LIMIT", limit)
    rows = documents(60) + [(900, "y" * 401, None, None), (901, "z" * 399, None, None)]
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = collections.Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    want = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        want[i] = (len(t), sum(gone), bytes(b for b, g in zip(t, gone) if not g))
    found = passages.without_repeats(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == want


def test_empty_tables(spark):
    none = frame(spark, documents(6)).filter(F.lit(False))
    model = tokenizer_file("piece_bpe_32k.model")
    assert near_duplicates.near_duplicate_groups(none, 5).count() == 0
    assert lines.without_repeated_lines(none).count() == 0
    assert passages.without_repeats(none).count() == 0
    assert mixing.mixed_totals(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert sentence_pieces.encode_sampled(none, model).count() == 0
    assert languages.with_language(none, languages.learn_languages(none)).count() == 0
