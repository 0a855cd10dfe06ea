"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a language's reference
text.  The better it fits the language, the fewer phrases it needs; their
number, divided by the text's length, estimates the cross-entropy of text and
language.  The language with the fewest phrases wins.

A suffix automaton of each reference answers "does this phrase go on?" with
one step per letter.  The references are bounded samples of labelled texts,
``REFERENCE`` letters for each language, so the automata fit every worker.
Texts are parsed whole: their letters are laid out in rows of ``ROW``, and a
step of the automata moves all rows at once (a row's end also ends a phrase,
in every language alike).

Defined results: a text that is null or has no letter is ``und`` with score 0;
equally good languages go to the first in alphabetical order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.ragged import ranges, text_slices

#: Letters of reference text per language, and of each text that adds to it.
REFERENCE = 40_000
FROM_EACH = 400
#: Letters that have a class of their own; the others share one.
CLASSES = 250
ROW = 192
UNKNOWN = "und"


def clean(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(letters of all texts in lower case, number of each text's letters); a run of other characters is one space."""
    lower = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    lengths = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le"), "<u4")
    code = np.where(is_letter(data), data, 32)
    text = np.repeat(np.arange(len(lengths)), lengths)
    keep = np.ones(len(code), dtype=bool)
    keep[1:] = (code[1:] != 32) | (code[:-1] != 32) | (text[1:] != text[:-1])
    return code[keep], np.bincount(text[keep], minlength=len(lengths))


_letters = np.zeros(0, dtype=bool)


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters (or marks that belong to them)."""
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters[codes]


class Automaton:
    """The suffix automaton of a text of letter classes: state 0 has read nothing, -1 is no such phrase."""

    def __init__(self, text: list[int], classes: int) -> None:
        steps: list[dict[int, int]] = [{}]
        length, link, last = [0], [-1], 0
        for c in text:
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in steps[at]:
                steps[at][c] = new
                at = link[at]
            if at >= 0:
                to = steps[at][c]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(steps)
                    steps.append(dict(steps[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and steps[at].get(c) == to:
                        steps[at][c] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new
        self.next = np.full((len(steps), classes), -1, np.int32)
        for state, found in enumerate(steps):
            self.next[state, list(found)] = list(found.values())


class LanguageModel:
    """One automaton per language over common letter classes."""

    def __init__(self, references: dict[str, str]) -> None:
        self.languages = sorted(references)
        letters = {k: clean(pa.array([v]))[0] for k, v in references.items()}
        common = Counter(np.concatenate(list(letters.values())).tolist()) if letters else Counter()
        self.class_of = np.zeros(0x110000, np.uint8)
        for k, (code, _) in enumerate(common.most_common(CLASSES)):
            self.class_of[code] = k + 1
        used = min(len(common), CLASSES) + 1
        self.automata = [Automaton(self.class_of[letters[k]].tolist(), used) for k in self.languages]

    def phrases(self, letters: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The number of phrases of every text (rows) in every language (columns)."""
        classes = self.class_of[letters]
        in_row = -(-counts // ROW)
        text = np.repeat(np.arange(len(counts)), in_row)
        place = ranges(np.zeros(len(counts), np.int64), in_row) * ROW
        starts = (np.cumsum(counts) - counts)[text] + place
        lengths = np.minimum(counts[text] - place, ROW)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, text = starts[order], lengths[order], text[order]
        active = np.searchsorted(-lengths, -np.arange(ROW), side="left")  # rows longer than each step
        out = np.zeros((len(counts), len(self.languages)))
        for k, automaton in enumerate(self.automata):
            table, width = automaton.next.ravel(), automaton.next.shape[1]
            state, found = np.zeros(len(starts), np.int32), np.ones(len(starts), np.int32)
            for step in range(ROW):
                n = active[step]
                if not n:
                    break
                letter = classes[starts[:n] + step]
                to = table[state[:n] * width + letter]
                ended = np.flatnonzero(to < 0)
                if len(ended):
                    found[ended] += 1
                    to[ended] = np.maximum(table[letter[ended]], 0)  # the letter begins the next phrase
                state[:n] = to
            out[:, k] = np.bincount(text, weights=found, minlength=len(counts))
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, score) of every text; the score weighs the languages by how well they fit."""
        letters, counts = clean(texts)
        text = np.repeat(np.arange(len(counts)), counts)
        known = np.bincount(text, weights=letters != 32, minlength=len(counts)) > 0
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        phrases = self.phrases(letters, counts)
        best = phrases.argmin(axis=1)
        # Each phrase costs about the logarithm of the reference's length to point at.
        weight = np.exp((phrases.min(axis=1, keepdims=True) - phrases) * np.log(REFERENCE) / np.sqrt(np.maximum(counts, 1))[:, None])
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, 1 / weight.sum(axis=1), 0.0)


def learn_languages(docs: DataFrame, reference: int = REFERENCE) -> LanguageModel:
    """A model from a bounded sample of the labelled ``docs`` (text, lang).

    Of each language, the texts with the least hashes give FROM_EACH letters
    each, until there are ``reference``.  Only those beginnings reach the
    caller, at most a few hundred for each language.
    """
    needed = -(-reference // FROM_EACH) * 2
    labelled = docs.filter("lang is not null and length(text) > 0")
    totals = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    # A hash below the wanted share leaves about twice as many texts as are needed.
    share = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, min(1.0, 2 * needed / n)))) if totals else F.lit(None)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.filter(drawn < share[F.col("lang")]) if totals else labelled
    sample = sample.select("lang", drawn.alias("h"), F.substr("text", F.lit(1), F.lit(FROM_EACH)).alias("text")).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))
    rows = sample.withColumn("rank", rank).filter(F.col("rank") <= needed).orderBy("lang", "rank").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    found = {k: "\n".join(v)[:reference] for k, v in texts.items()}
    return LanguageModel(found)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), predicted from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(others).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                names, score = shared.value.predict(rows.column("text"))
                yield rows.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(score))

    return docs.select(others).mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    """Rows kept from learning: a quarter, by a checksum of ``key``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
