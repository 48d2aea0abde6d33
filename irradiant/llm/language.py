"""Language of a text from bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its common n-grams.  The filters lie side
by side, one bit of every slot for each language, so that two lookups return
all languages whose filter holds an n-gram, or two for every 64 languages.  A text's hits are counted for
each language and corrected for the hits that the filter's filling gives by
chance; the language with the largest corrected share of n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from irradiant.llm.text import PUNCTUATION, Texts, range_sums, text_blocks

SLOTS = 1 << 20
# Languages whose bits of a slot share a machine word.
WORD = 64
UNDETERMINED = "und"
# An n-gram is common in a language from this share of the n-grams of its sample on.
COMMON = 2e-5


def gram_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two slots for the three bytes from every position on, and whether they touch a word and stay in their text."""
    grams = texts.grams() & np.uint32(0xFFFFFF)
    letters = ~PUNCTUATION[texts.data]
    used = letters.copy()
    used[:-1] |= letters[1:]
    used[texts.bounds[1:] - 1] = False
    used[np.maximum(texts.bounds[1:] - 2, 0)] = False
    mixed = (grams * np.uint32(0x9E3779B1)) ^ (grams >> np.uint32(7))
    return mixed * np.uint32(0x85EBCA6B) >> np.uint32(12), mixed * np.uint32(0xC2B2AE35) >> np.uint32(12), used


@dataclass
class LanguageFilters:
    """``slots``: a bit for each language, in rows of up to 64; ``chance``: each filter's share of false positives."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def shares(self, texts: Texts) -> np.ndarray:
        """Corrected share of each text's n-grams that each language holds; a row for each text."""
        one, two, used = gram_slots(texts)
        total = np.maximum(range_sums(used, texts.bounds[:-1], texts.bounds[1:]), 1)
        out = np.empty((len(texts), len(self.languages)))
        kind = self.slots.dtype.type
        for k, chance in enumerate(self.chance):
            if k % WORD == 0:
                row = self.slots[k // WORD]
                found = np.where(used, row[one] & row[two], 0).astype(kind)
            bit = (found >> kind(k % WORD)) & kind(1)
            out[:, k] = (range_sums(bit, texts.bounds[:-1], texts.bounds[1:]) / total - chance) / (1 - chance)
        return np.clip(out, 0, 1)

    def predict(self, texts: Texts, column: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        shares = self.shares(texts)
        best = shares.argmax(axis=1)
        scores = shares[np.arange(len(texts)), best]
        ascii_letter = (texts.data >= 97) & (texts.data <= 122)
        lettered = range_sums(ascii_letter, texts.bounds[:-1], texts.bounds[1:]) > 0
        for i in np.flatnonzero(~lettered):
            lettered[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)], np.where(lettered, scores, 0.0)


def train_filters(sample: pa.Table) -> LanguageFilters:
    """Filters from ``sample`` (``text``, ``label``: the language)."""
    languages = sorted(set(sample["label"].to_pylist()))
    kind = np.dtype("u1") if len(languages) <= 8 else np.dtype("u8")
    slots, chance = np.zeros((-(-len(languages) // WORD), SLOTS), kind), np.zeros(len(languages))
    for k, language in enumerate(languages):
        row, bit = slots[k // WORD], kind.type(k % WORD)
        rows = sample.filter(pc.equal(sample["label"], language)).combine_chunks()
        counts: dict[tuple[int, int], int] = {}
        pairs = []
        for batch in rows.to_batches():
            for _, texts in text_blocks(batch):
                one, two, used = gram_slots(texts)
                pairs.append(one[used].astype(np.uint64) << np.uint64(32) | two[used])
        found, counts = np.unique(np.concatenate(pairs or [np.zeros(0, np.uint64)]), return_counts=True)
        common = found[counts >= max(1, COMMON * counts.sum())]
        for slot in (common >> np.uint64(32), common & np.uint64(0xFFFFFFFF)):
            row[slot.astype(np.int64)] |= kind.type(1) << bit
        chance[k] = ((row >> bit) & kind.type(1)).mean() ** 2
    return LanguageFilters(languages, slots, chance)


def identify(docs: DataFrame, filters: LanguageFilters, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0.  A tie goes
    to the language that sorts first.  Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                languages, scores = shared.value.predict(texts, rows.column(1))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(languages, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    docs = docs.select(key, "text")
    return docs.mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, lang_pred string, score double")
