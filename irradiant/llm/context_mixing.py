"""Probability of whole texts from a bitwise context-mixing model.

A text is coded byte by byte, and each byte as a path of yes-no decisions down
a Huffman tree.  Several predictors estimate each decision from counts kept
under a hash of its context: the bytes before it, or the word so far.  Their
log odds are added with weights that a gate, the place in the tree, selects.  A
last stage refines the result by what was really seen at that place and
confidence.  The bits of all decisions add up to the text's total.

All of it is learned from every training text, in three passes.  In each, a
task fills tables of fixed size, and Spark adds them up: uses of bytes shape the
tree, outcomes of decisions by context give the predictors, and situations give
the weights and the last stage.  A situation is a place in the tree with the
rough log odds of every predictor there, had it not seen the decision itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irradiant.llm.tables import stored
from irradiant.llm.text import BLOCK_BYTES, PUNCTUATION, Texts, mix, range_sums, text_blocks

# Bytes of context of each predictor; the last predictor uses the word so far and the byte before it.
ORDERS = (2, 3, 5)
TABLE_BITS = 20
TABLES = len(ORDERS) + 1
# Counts of a table that travel in one row.
SLICE = 1 << 16
END = 255
# Steps of log odds at which the last stage refines.
LEVELS = 24
# Size of the memory for bytes that recur in their contexts, and of the one for frequent words.
MEMORY_BITS, WORD_BITS = 21, 20
# Where the log odds of a predictor are cut for situations, and the bits that number the ranges between.
CUTS, CUT_BITS = (-5.0, -3.0, -1.2, 0.0, 1.2, 3.0, 5.0), 3
# Steps of a fit, and the pull towards its start, which counts where little was seen.
NEWTON_STEPS, PULL = 20, 5.0
# Bytes whose decisions are held at once.
PART_BYTES = 1 << 16
# Stands for a text's end among word hashes.
END_WORD = 1
# Blocks whose words are counted together.
WORD_BLOCKS = 64


def huffman_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each byte the length and first place of its path, and the nodes and decisions of all paths."""
    heap = [(int(c) + 1, symbol, (symbol,)) for symbol, c in enumerate(counts)]
    heapq.heapify(heap)
    steps: list[list[tuple[int, int]]] = [[] for _ in counts]
    for node in range(len(counts) - 1):
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for branch, symbols in ((0, left), (1, right)):
            for symbol in symbols:
                steps[symbol].append((node, branch))
        heapq.heappush(heap, (a + b, 256 + node, left + right))
    lengths = np.array([len(s) for s in steps])
    flat = np.array([pair for s in steps for pair in reversed(s)])
    return lengths, np.cumsum(lengths) - lengths, flat[:, 0].astype(np.uint32), flat[:, 1].astype(np.uint8)


@dataclass
class Decisions:
    """Decisions of some bytes: the byte each belongs to, its node and outcome, and its slot in every table."""

    byte: np.ndarray
    node: np.ndarray
    taken: np.ndarray
    slots: list[np.ndarray]


def contexts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte, hashes of its contexts (a row for each table), and one key for the byte and all its contexts."""
    data = texts.data.copy()
    data[texts.bounds[1:] - 1] = END
    rows, context, before = [], np.zeros(len(data), np.uint32), data
    for depth in range(1, max(ORDERS) + 1):
        # what lies before a text's start reads as its end mark, whatever text came before
        earlier = np.empty_like(data)
        earlier[0], earlier[1:] = END, before[:-1]
        if depth > 1:
            earlier[last == END] = END
        context = context * np.uint32(0x2F0B4C47) + (earlier + np.uint32(depth))
        last = before = earlier
        if depth in ORDERS:
            rows.append(context)
    starts, ends, _ = texts.words(PUNCTUATION)
    begin = np.zeros(len(data), np.int64)
    for places in (starts, ends, texts.bounds[:-1]):
        begin[places] = places
    words = texts.hashes(np.maximum.accumulate(begin), np.arange(len(data)))
    rows.append(words.astype(np.uint32))
    keys = mix(words ^ context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + data)
    return data, np.stack(rows), keys


def decisions(data: np.ndarray, rows: np.ndarray, paths: tuple) -> Decisions:
    lengths, first, nodes, branches = paths
    sizes = lengths[data]
    byte = np.repeat(np.arange(len(data)), sizes)
    place = np.arange(len(byte)) + np.repeat(first[data] - (np.cumsum(sizes) - sizes), sizes)
    node, taken = nodes[place], branches[place]
    step, slots = node * np.uint32(0x9E3779B1), []
    for context in rows:
        value = (context * np.uint32(0x85EBCA6B))[byte] + step
        slots.append(((value ^ value >> np.uint32(15)) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - TABLE_BITS))
    return Decisions(byte, node, taken, slots)


@dataclass
class ContextMixer:
    paths: tuple
    tables: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def mixed(self, d: Decisions) -> np.ndarray:
        """Log odds of every decision."""
        odds = self.weights[-1][d.node].copy()
        for weight, table, slot in zip(self.weights, self.tables, d.slots, strict=False):
            odds += weight[d.node] * table[slot]
        return odds

    def level(self, node: np.ndarray, odds: np.ndarray) -> np.ndarray:
        return node * np.uint32(LEVELS) + np.clip(odds * 1.5 + LEVELS / 2, 0, LEVELS - 1).astype(np.uint32)

    def costs(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Nats that each byte costs in its contexts."""
        parts = [slice(at, at + PART_BYTES) for at in range(0, len(data), PART_BYTES)]
        return np.concatenate([self._costs(data[part], rows[:, part]) for part in parts] or [np.zeros(0)])

    def _costs(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        d = decisions(data, rows, self.paths)
        odds = self.mixed(d)
        odds += self.refined[self.level(d.node, odds)]
        wrong = np.where(d.taken, -odds, odds)
        cost = np.maximum(wrong, 0) + np.log(1 + np.exp(-np.abs(wrong)))
        return np.bincount(d.byte, cost, len(data))


class Scorer:
    """Scores texts with a model, and remembers what bytes cost in their contexts, as most of them recur."""

    def __init__(self, model: ContextMixer):
        self.model = model
        self.keys, self.known = np.zeros(1 << MEMORY_BITS, np.uint64), np.zeros(1 << MEMORY_BITS)

    def log10(self, texts: Texts) -> np.ndarray:
        """log10 probability of each text, its end included."""
        data, rows, keys = contexts(texts)
        place = (keys >> np.uint64(64 - MEMORY_BITS)).astype(np.int64)
        cost = self.known[place]
        new = np.flatnonzero(self.keys[place] != keys)
        cost[new] = self.model.costs(data[new], rows[:, new])
        self.keys[place[new]], self.known[place[new]] = keys[new], cost[new]
        return -range_sums(cost, texts.bounds[:-1], texts.bounds[1:]) / np.log(10)


def log_odds_table(counts: np.ndarray) -> np.ndarray:
    """Log odds from counts of both outcomes; few counts give odds near even."""
    counts = counts.reshape(TABLES, -1, 2).astype(np.float32)
    return np.log((counts[..., 1] + 0.3) / (counts[..., 0] + 0.3))


class Counter:
    """Counts the outcomes of all decisions of some texts.

    A byte that recurs in its contexts waits with its number of uses, and its
    decisions are counted when another takes its place, or at the end.
    """

    def __init__(self, paths: tuple):
        self.paths, size = paths, 1 << MEMORY_BITS
        self.counts = self._nothing()
        self.keys, self.uses = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.data, self.rows = np.zeros(size, np.uint8), np.zeros((TABLES, size), np.uint32)

    def _nothing(self) -> np.ndarray:
        return np.zeros((TABLES, 2 << TABLE_BITS), np.int32)

    def _enter(self, d: Decisions, uses: np.ndarray) -> None:
        for table, slot in zip(self.counts, d.slots, strict=True):
            np.add.at(table, (slot * np.uint32(2) + d.taken).astype(np.int64), uses)

    def _count(self, places: np.ndarray) -> None:
        for at in range(0, len(places), PART_BYTES):
            part = places[at : at + PART_BYTES]
            d = decisions(self.data[part], self.rows[:, part], self.paths)
            self._enter(d, self.uses[part][d.byte])
        self.uses[places] = 0

    def add(self, texts: Texts) -> None:
        data, rows, keys = contexts(texts)
        places = (keys >> np.uint64(64 - MEMORY_BITS)).astype(np.int64)
        held = self.keys[places] == keys
        np.add.at(self.uses, places[held], np.int32(1))
        waiting = np.flatnonzero(~held)
        while len(waiting):
            own, place = keys[waiting], places[waiting]
            self._count(np.unique(place[self.uses[place] > 0]))
            # of those that share a place, the last one has it now
            self.keys[place] = own
            held = self.keys[place] == own
            enter = waiting[held]
            self.data[places[enter]], self.rows[:, places[enter]] = data[enter], rows[:, enter]
            np.add.at(self.uses, place[held], np.int32(1))
            waiting = waiting[~held]

    def finish(self) -> np.ndarray:
        self._count(np.flatnonzero(self.uses))
        return self.counts


class SituationCounter(Counter):
    """Counts the outcomes of decisions by situation; ``ranges`` has the range of log odds for each slot and outcome."""

    def __init__(self, paths: tuple, ranges: np.ndarray):
        super().__init__(paths)
        self.ranges = ranges

    def _nothing(self) -> np.ndarray:
        return np.zeros(512 << CUT_BITS * TABLES, np.int32)

    def _enter(self, d: Decisions, uses: np.ndarray) -> None:
        situation = d.node.astype(np.int64)
        for table, slot in zip(self.ranges, d.slots, strict=True):
            situation = situation << CUT_BITS | table[slot * np.uint32(2) + d.taken]
        np.add.at(self.counts, situation * 2 + d.taken, uses)


def odds_ranges(tables: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The range that each log odds of a table lies in, and the mean of every range, from log odds and their uses."""
    ranges, means = [], []
    for odds, uses in tables:
        ranges.append(np.digitize(odds, CUTS).astype(np.uint8))
        total = np.bincount(ranges[-1], uses, 1 << CUT_BITS)
        means.append(np.bincount(ranges[-1], uses * odds, 1 << CUT_BITS) / np.maximum(total, 1))
    return np.stack(ranges), np.stack(means)


def odds_without_own(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each table the log odds that a decision finds when its own outcome is not counted, and the uses of each."""
    for table in counts.reshape(TABLES, -1, 2):
        rest = np.maximum(table - 1, 0) + np.float32(0.3)
        other = table + np.float32(0.3)
        yield np.log(np.stack([other[:, 1] / rest[:, 0], rest[:, 1] / other[:, 0]], 1)).ravel(), table.ravel()


def fit_mixer(paths: tuple, tables: np.ndarray, sample: list[Texts]) -> ContextMixer:
    """Fit weights and refinement on texts that ``tables`` were not counted from."""
    ranges, means = odds_ranges((np.repeat(odds, 2), np.ones(2 * len(odds))) for odds in tables)
    counter = SituationCounter(paths, ranges)
    for texts in sample:
        counter.add(texts)
    return fit_situations(paths, tables, means, counter.finish())


def fit_situations(paths: tuple, tables: np.ndarray, means: np.ndarray, counts: np.ndarray) -> ContextMixer:
    """Fit weights by Newton's method, a logistic regression for each node, and then the refinement."""
    outcomes = counts.reshape(-1, 2)
    found = np.flatnonzero(outcomes.any(axis=1))
    taken, uses = outcomes[found, 1].astype(float), outcomes[found].sum(axis=1).astype(float)
    node = found >> CUT_BITS * TABLES
    inputs = [mean[found >> CUT_BITS * (TABLES - 1 - i) & (1 << CUT_BITS) - 1] for i, mean in enumerate(means)] + [np.ones(len(found))]
    start = np.array([0.4] * TABLES + [0.0])
    weights = np.tile(start, (256, 1))
    for _ in range(NEWTON_STEPS):
        chance = 1 / (1 + np.exp(-sum(weights[node, i] * x for i, x in enumerate(inputs))))
        error, spread = taken - uses * chance, uses * chance * (1 - chance)
        slope = np.stack([np.bincount(node, error * x, 256) for x in inputs], 1) - PULL * (weights - start)
        bend = np.stack([np.stack([np.bincount(node, spread * x * y, 256) for y in inputs], 1) for x in inputs], 1)
        step = np.linalg.solve(bend + PULL * np.eye(len(inputs)), slope[..., None])[..., 0]
        weights += np.clip(step, -0.5, 0.5)
    model = ContextMixer(paths, tables, weights.T.astype(np.float32), np.zeros(256 * LEVELS, np.float32))
    odds = sum(weights[node, i] * x for i, x in enumerate(inputs))
    level = model.level(node.astype(np.uint32), odds)
    for _ in range(NEWTON_STEPS):
        chance = 1 / (1 + np.exp(-odds - model.refined[level]))
        error = np.bincount(level, taken - uses * chance, len(model.refined)) - PULL * model.refined
        spread = np.bincount(level, uses * chance * (1 - chance), len(model.refined))
        model.refined += np.clip(error / (spread + PULL), -0.5, 0.5).astype(np.float32)
    return model


@dataclass
class LanguageModel:
    """``words``: hash and uses of every training word; ``tokens``: all their uses; ``frequent``: a table of both by hash."""

    mixer: ContextMixer
    words: DataFrame
    tokens: int
    distinct: int
    frequent: tuple[np.ndarray, np.ndarray]


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first of each text."""
    starts, ends, first = texts.words()
    return texts.hashes(starts, ends).view(np.int64), first


def _word_batch(found: list[np.ndarray], ends: int) -> pa.RecordBatch:
    words, uses = np.unique(np.concatenate(found), return_counts=True)
    words, uses = np.append(words, END_WORD), np.append(uses, ends)
    nothing = pa.nulls(len(words), pa.int32()), pa.nulls(len(words), pa.binary()), pa.nulls(len(words), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(words), pa.array(uses), *nothing], ["word", "uses", "part", "places", "counts"])


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the fewest bytes each."""
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _slices(counts: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Tables of counts as rows: the number of a slice, and places and values of what is not zero there."""
    for part, values in enumerate(counts.reshape(-1, SLICE)):
        places = np.flatnonzero(values)
        if len(places):
            yield part, places.astype(np.uint16).tobytes(), _narrow(values[places]).tobytes()


def _byte_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(256, np.int64)
    for batch in batches:
        for _, texts in text_blocks(batch):
            uses += np.bincount(texts.data, minlength=256)
            # the space after each text stands for its end
            uses[[0x20, END]] += [-len(texts), len(texts)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(uses)], ["byte", "uses"])


def _gather(paths: tuple):
    """A task that counts words and the outcomes of decisions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, found, ends = Counter(paths), [], 0
        for batch in batches:
            for _, texts in text_blocks(batch):
                found.append(word_hashes(texts)[0])
                ends += len(texts)
                counter.add(texts)
                if len(found) == WORD_BLOCKS:
                    yield _word_batch(found, ends)
                    found, ends = [], 0
        if found:
            yield _word_batch(found, ends)
        for part, places, counts in _slices(counter.finish()):
            none = pa.nulls(1, pa.int64())
            row = pa.array([part], pa.int32()), pa.array([places]), pa.array([counts])
            yield pa.RecordBatch.from_arrays([none, none, *row], ["word", "uses", "part", "places", "counts"])

    return run


def _gather_situations(shared):
    """A task that counts outcomes by situation; ``shared`` holds the paths and the ranges of log odds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SituationCounter(*shared.value)
        for batch in batches:
            for _, texts in text_blocks(batch):
                counter.add(texts)
        for part, places, counts in _slices(counter.finish()):
            row = pa.array([part], pa.int32()), pa.array([places]), pa.array([counts])
            yield pa.RecordBatch.from_arrays(list(row), ["part", "places", "counts"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, places, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total = sums.setdefault(part, np.zeros(SLICE, np.int64))
            total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, f"u{2 * len(counts) // len(places)}")
    for part, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The tables that all tasks counted, added up."""
    counts = np.zeros((size // SLICE, SLICE), np.int64)
    for row in parts.repartition("part").mapInArrow(_add_up, "part int, counts binary").toArrow().to_pylist():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel()


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the texts of all rows; NULL texts count as empty."""
    texts = docs.select("text")
    seen = np.zeros(256, np.int64)
    for row in texts.mapInArrow(_byte_uses, "byte long, uses long").groupBy("byte").agg(F.sum("uses").alias("uses")).collect():
        seen[row["byte"]] = row["uses"]
    paths = huffman_paths(seen)

    schema = "word long, uses long, part int, places binary, counts binary"
    gathered = stored(texts.mapInArrow(_gather(paths), schema), "language-counts")
    words = stored(gathered.filter("word is not null").groupBy("word").agg(F.sum("uses").alias("uses")), "words")
    counts = _summed(gathered.filter("part is not null").select("part", "places", "counts"), TABLES * (2 << TABLE_BITS))
    ranges, means = odds_ranges(odds_without_own(counts))
    tables = log_odds_table(counts)
    del counts
    shared = docs.sparkSession.sparkContext.broadcast((paths, ranges))
    situations = texts.mapInArrow(_gather_situations(shared), "part int, places binary, counts binary")
    mixer = fit_situations(paths, tables, means, _summed(situations, 512 << CUT_BITS * TABLES))
    shared.destroy()

    totals = words.agg(F.sum("uses"), F.count("*")).first()
    top = words.orderBy(F.desc("uses"), "word").limit(1 << WORD_BITS).toArrow().sort_by("uses")
    hashes, uses = np.zeros(2 << WORD_BITS, np.int64), np.zeros(2 << WORD_BITS, np.int64)
    place = _word_places(top["word"].to_numpy())
    # of words with one place the most frequent stays; the join finds the others
    hashes[place], uses[place] = top["word"].to_numpy(), top["uses"].to_numpy()
    return LanguageModel(mixer, words, totals[0] or 0, totals[1], (hashes, uses))


def _word_places(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(63 - WORD_BITS)).astype(np.int64)


def text_scores(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row of ``docs``.

    ``score`` is the log10 probability of the text with A-Z in lower case,
    ``base_score`` that of its words and end by training frequency.  A NULL
    text is empty and has one token, its end.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.mixer, model.frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, (hashes, uses) = shared.value
        scorer = Scorer(mixer)
        end = uses[_word_places(np.array([END_WORD]))[0]] if hashes[_word_places(np.array([END_WORD]))[0]] == END_WORD else 0
        for batch in batches:
            for rows, texts in text_blocks(batch, "text"):
                words, first = word_hashes(texts)
                place = _word_places(words)
                here = hashes[place] == words
                logs = np.where(here, np.log10(uses[place] + 1.0), 0)
                rare = np.concatenate(([0], np.cumsum(~here)))[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0), rows.column(1), pa.array(np.diff(first) + 1),
                        pa.array(np.diff(first) - np.diff(rare) + (end > 0)),
                        pa.array(range_sums(logs, first[:-1], first[1:]) + np.log10(end + 1.0)), pa.array(scorer.log10(texts)),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~here])),
                    ],
                    ["row", key, "n_tokens", "n_known", "logs", "score", "rare"],
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"row long, `{key}` {kind}, n_tokens long, n_known long, logs double, score double, rare array<long>"
    scored = docs.select(F.monotonically_increasing_id().alias("row"), key, "text").mapInArrow(run, schema)
    scored = stored(scored, "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.words, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("uses") + 1.0)).alias("more_logs"))
    space = F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        key, "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * space).alias("base_score"), "score",
    )
