"""Repeating stretches of texts: the same words over and over.

A run is a longest stretch of words that repeats with a period.  Two places
one period apart begin the same words, up to the run's end, and have different
words before them and after: they are a maximal pair.  Suffixes that share
words form the intervals of the LCP-interval tree, which is walked from its
leaves up.  Each interval keeps its places in text order and listed by the word
on their left; where two intervals meet, only places with different left words
can pair, and of those only next neighbours, since a period in between would be
the shorter one.  Pairs that are close enough for their shared length are the
runs; nothing has to be extended.

Only texts in which some stretch of words occurs twice are walked.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from irradiant.llm.text import Texts, mix, text_blocks

BLOCK_BYTES = 1 << 20
WORD_STEP = np.uint64(0x9E3779B97F4A7C15)


def least_shared(length: int, exponent: int) -> int:
    """Fewest words that the two places of a run's maximal pair share."""
    return min(max(length - period, (exponent - 1) * period) for period in range(1, length + 1))


def _repeating(texts: Texts, shared: int) -> np.ndarray:
    """Indices of texts that have some ``shared`` words twice; a few others may be among them."""
    starts, ends, first = texts.words()
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    places = np.flatnonzero(text[: 1 - shared or None] == text[shared - 1 :])
    words, grams = texts.hashes(starts, ends), np.zeros(len(places), np.uint64)
    for i in range(shared):
        grams = grams * WORD_STEP + words[places + i]
    grams = mix(grams + text[places].astype(np.uint64) * WORD_STEP)
    ordered = np.sort(grams)
    return np.unique(text[places][np.isin(grams, ordered[1:][ordered[1:] == ordered[:-1]])])


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``words`` in the order of what follows them, and how many words each shares with the next in that order.

    Numbers stand for words.  No number may stand after the last place where a stretch is repeated: end each text with one of its own.
    """
    places = len(words)
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate(([True], words[order][1:] != words[order][:-1]))
    rank = np.empty(places, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(places), 0))
    ranks, step = [rank], 1
    while len(shared := np.flatnonzero(np.bincount(rank, minlength=places)[rank] > 1)):
        keys = rank[shared].astype(np.int64) * places + rank[shared + step]
        by_key = np.argsort(keys, kind="stable")
        shared, keys, old = shared[by_key], keys[by_key], rank[shared[by_key]]
        at = np.arange(len(keys))
        group = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), at, 0))
        equal = np.maximum.accumulate(np.where(np.concatenate(([True], keys[1:] != keys[:-1])), at, 0))
        rank = rank.copy()
        rank[shared] = old + equal - group
        ranks.append(rank)
        step *= 2
    order = np.empty(places, np.int64)
    order[rank] = np.arange(places)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(places - 1, np.int64)
    for level in reversed(range(len(ranks))):
        same = (ranks[level][left] == ranks[level][right]) << level
        left, right, common = left + same, right + same, common + same
    return order, common


class _Runs:
    """Runs found so far, by start and length; the shortest period of each."""

    def __init__(self, words: np.ndarray, length: int, exponent: int):
        self.before = [-1, *words[:-1].tolist()]
        self.length, self.exponent = length, exponent
        self.periods: dict[tuple[int, int], int] = {}

    def leaf(self, place: int) -> tuple[list[int], dict[int, list[int]]]:
        return [place], {self.before[place]: [place]}

    def join(self, one: tuple, other: tuple, shared: int) -> tuple:
        """Both intervals' places as one interval; those of different intervals share exactly ``shared`` words."""
        (places, lists), (fewer, classes) = (one, other) if len(one[0]) >= len(other[0]) else (other, one)
        for left, members in classes.items():
            if len(lists) == 1 and left in lists:
                continue
            for place in members:
                at = bisect(places, place)
                for near in places[max(at - 1, 0) : at + 1]:
                    period = abs(near - place)
                    if self.before[near] != left and shared >= max((self.exponent - 1) * period, self.length - period):
                        run = min(near, place), shared + period
                        self.periods[run] = min(period, self.periods.get(run, period))
        for left, members in classes.items():
            lists.setdefault(left, []).extend(members)
            for place in members:
                insort(places, place)
        return places, lists


def runs_of(words: np.ndarray, length: int, exponent: int) -> np.ndarray:
    """Runs in ``words`` (see ``suffixes``) of at least ``length`` words and ``exponent`` periods: rows of start, length, period."""
    order, common = suffixes(words)
    least, runs, open_ = least_shared(length, exponent), _Runs(words, length, exponent), []
    # only intervals that share enough words are walked
    for at in np.flatnonzero(np.concatenate((common >= least, [False])) | np.concatenate(([False], common >= least))).tolist():
        node, shared = runs.leaf(int(order[at])), int(common[at]) if at < len(common) else 0
        while open_ and open_[-1][0] >= shared:
            depth, before = open_.pop()
            node = runs.join(before, node, depth)
        if shared >= least:
            open_.append((shared, node))
    found = np.array([(start, size, period) for (start, size), period in runs.periods.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _block_runs(texts: Texts, words: list[list[bytes]], length: int, exponent: int) -> dict[int, np.ndarray]:
    """Runs of each text that has any."""
    chosen = _repeating(texts, least_shared(length, exponent))
    if not len(chosen):
        return {}
    sizes = np.array([len(words[i]) for i in chosen])
    codes = pa.array([w for i in chosen for w in words[i]], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    # a text's words are numbered apart from all others', and its end too
    text, ends = np.repeat(np.arange(len(chosen)), sizes), np.cumsum(sizes)
    numbers = np.insert((codes + 1) * len(chosen) + text, ends, -1 - np.arange(len(chosen)))
    runs = runs_of(numbers, length, exponent)
    begins = ends - sizes + np.arange(len(chosen))
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[owner]
    return {int(chosen[i]): runs[owner == i] for i in np.unique(owner)}


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` without those that any run has after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_runs(docs: DataFrame, length: int = 6, exponent: int = 4, key: str = "doc_id") -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists each stretch of at least ``length`` words that repeats its smallest period at least ``exponent`` times
    and cannot grow, as word number ``start``, ``length`` and ``period``.  ``collapsed`` is the text with each run cut to
    its first period, and one space between words.  White space separates words; letter case counts.

    A NULL or empty text has no run and is empty collapsed.  Repeated rows are judged alike; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, "text", BLOCK_BYTES):
                raw, bounds = texts.raw.tobytes(), texts.bounds.tolist()
                words = [raw[a:b].split() for a, b in zip(bounds, bounds[1:])]
                found = _block_runs(texts, words, length, exponent)
                short = [_collapsed(w, found[i]) if i in found else b" ".join(w) for i, w in enumerate(words)]
                sizes = np.array([len(found.get(i, ())) for i in range(len(words))])
                table = np.concatenate([np.zeros((0, 3), np.int64), *(found[i] for i in sorted(found))])
                runs = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], ["start", "length", "period"])
                listed = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), runs)
                yield pa.RecordBatch.from_arrays([rows.column(0), listed, pa.array(short, pa.binary()).cast(pa.string())], [key, "runs", "collapsed"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(key, "text").mapInArrow(run, schema)
