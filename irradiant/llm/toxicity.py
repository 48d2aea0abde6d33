"""Toxic spans and document scores from a linear-chain conditional random field.

Each line is a chain of tokens, and each token is toxic or not.  A token's
score is a sum of learned weights for the word and its beginnings; two
neighbouring labels add a transition weight.  The
forward-backward pass gives every token's probability of being toxic.  A
document scores as its most toxic token does, and tokens of one half or more
are its offending spans.

Labels come for whole documents.  Token labels for training are derived from
them: in a toxic document, those tokens are toxic whose word or beginning
occurs in toxic documents significantly more often than in others.  Uses
between the same two neighbours count once, so that copies of a document are
no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from irradiant.llm.text import PUNCTUATION, Texts, mix, text_blocks

BUCKETS = 1 << 20
# Longer lines are cut into chains of so many tokens.
CHAIN = 48
STEM_BYTES = (4, 5)
# Evidence, in nats, that a feature's share of toxic documents is no accident.
EVIDENCE = 12.0


@dataclass
class Tokens:
    """Tokens of a block: byte range, first of each text, chain and place in it, feature buckets by kind, and a hash of both neighbours."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    chain: np.ndarray
    place: np.ndarray
    features: np.ndarray
    context: np.ndarray


def tokens_of(texts: Texts) -> Tokens:
    starts, ends, first = texts.words(PUNCTUATION)
    lines = np.cumsum(texts.data == 10)
    new = np.ones(len(starts), bool)
    new[1:] = lines[starts[1:]] != lines[starts[:-1]]
    new[first[:-1][first[:-1] < len(starts)]] = True
    index = np.arange(len(starts))
    place = (index - np.maximum.accumulate(np.where(new, index, 0))) % CHAIN if len(starts) else index
    words = texts.hashes(starts, ends)
    stems = [texts.hashes(starts, np.minimum(ends, starts + size)) for size in STEM_BYTES]
    kinds = [words, *stems]
    features = np.stack([((h * np.uint64(2 * k + 3)) >> np.uint64(44)).astype(np.int32) for k, h in enumerate(kinds)])
    context = mix(np.roll(words, 1) ^ (np.roll(words, -1) >> np.uint64(1))) >> np.uint64(24)
    return Tokens(starts, ends, first, np.cumsum(place == 0) - 1, place, features, context)


def _log_odds(change: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Log odds after one transition, from those before it."""
    return np.logaddexp(change[0, 1], change[1, 1] + odds) - np.logaddexp(change[0, 0], change[1, 0] + odds)


@dataclass
class ChainField:
    weights: np.ndarray
    bias: float
    change: np.ndarray

    def emissions(self, tokens: Tokens) -> np.ndarray:
        return self.weights[tokens.features].sum(axis=0, dtype=np.float32) + np.float32(self.bias)

    def passes(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emission, forward and backward log odds of a toxic label for every token."""
        chains = int(tokens.chain[-1]) + 1 if len(tokens.chain) else 0
        steps = int(tokens.place.max()) + 1 if chains else 0
        emission = self.emissions(tokens)
        grid, inside = np.zeros((steps + 1, chains), np.float32), np.zeros((steps + 1, chains), bool)
        grid[tokens.place, tokens.chain], inside[tokens.place, tokens.chain] = emission, True
        change = self.change.astype(np.float32)
        forward, backward = grid.copy(), np.zeros_like(grid)
        for t in range(1, steps):
            forward[t] += _log_odds(change, forward[t - 1])
        for t in range(steps - 2, -1, -1):
            backward[t] = np.where(inside[t + 1], _log_odds(change.T, grid[t + 1] + backward[t + 1]), 0)
        return emission, forward[tokens.place, tokens.chain], backward[tokens.place, tokens.chain]

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Each token's probability of being toxic."""
        _, forward, backward = self.passes(tokens)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))

    def scores(self, texts: Texts) -> tuple[np.ndarray, list[list[dict]]]:
        """For each text its score (0 without tokens) and its toxic spans in code points."""
        tokens = tokens_of(texts)
        marginals = self.marginals(tokens)
        scores = np.zeros(len(texts))
        some = tokens.first[1:] > tokens.first[:-1]
        if some.any():
            scores[some] = np.maximum.reduceat(marginals, tokens.first[:-1][some])
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        toxic = np.flatnonzero(marginals >= 0.5)
        if len(toxic):
            points = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
            owners = np.searchsorted(tokens.first, toxic, "right") - 1
            origin = points[texts.bounds[owners]]
            for text, start, end in zip(owners, points[tokens.starts[toxic]] - origin, points[tokens.ends[toxic]] - origin, strict=True):
                spans[text].append({"start": int(start), "end": int(end)})
        return scores, spans


def _token_labels(blocks: list[Tokens], toxic: list[np.ndarray]) -> list[np.ndarray]:
    """Labels of all tokens, from the labels of their texts."""
    kinds = 1 + len(STEM_BYTES)
    counts = np.zeros((2, kinds, BUCKETS))
    for kind in range(kinds):
        for label in (0, 1):
            uses = [
                (t.features[kind].astype(np.uint64) << np.uint64(40) | t.context)[np.repeat(owners == label, np.diff(t.first))]
                for t, owners in zip(blocks, toxic, strict=True)
            ]
            counts[label, kind] = np.bincount((np.unique(np.concatenate(uses)) >> np.uint64(40)).astype(np.int64), minlength=BUCKETS)
    share = counts[1, 0].sum() / counts[:, 0].sum()
    total = np.maximum(counts.sum(axis=0), 1)
    found = np.clip(counts[1] / total, 1e-9, 1 - 1e-9)
    evidence = total * (found * np.log(found / share) + (1 - found) * np.log((1 - found) / (1 - share)))
    telling = (evidence > EVIDENCE) & (found > (9 + share) / 10)
    out = []
    for tokens, labels in zip(blocks, toxic, strict=True):
        owners = np.repeat(labels.astype(bool), np.diff(tokens.first))
        out.append(owners & np.any([telling[k][tokens.features[k]] for k in range(kinds)], axis=0))
    return out


def train_field(sample: pa.Table, steps: int = 240, rate: float = 0.3) -> ChainField:
    """Fit on ``sample`` (``text``, ``label``; 1 is toxic) in ``steps`` steps or two rounds, whichever are more.

    Without rows of both labels every token is clean.
    """
    field = ChainField(np.zeros(BUCKETS, np.float32), -4.0, np.zeros((2, 2)))
    blocks, toxic = [], []
    for batch in sample.combine_chunks().to_batches():
        for rows, texts in text_blocks(batch):
            blocks.append(tokens_of(texts))
            toxic.append(np.array(rows.column(1).to_pylist(), float))
    if not toxic or len(np.unique(np.concatenate(toxic))) < 2:
        return field
    squares, change_squares = np.full(BUCKETS, 1.0), np.full((2, 2), 1e-6)
    targets = _token_labels(blocks, toxic)
    for _ in range(max(2, -(-steps // len(blocks)))):
        for tokens, target in zip(blocks, targets, strict=True):
            emission, forward, backward = field.passes(tokens)
            error = 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60))) - target
            slope = sum(np.bincount(f, error, BUCKETS) for f in tokens.features)
            squares += slope * slope
            field.weights -= (rate * slope / np.sqrt(squares)).astype(np.float32)
            field.bias -= rate * error.sum() / (1 + target.sum() + len(target) ** 0.5)
            # expected less observed label pairs inside the chains
            pair = np.flatnonzero(tokens.place[1:] > 0)
            ahead = emission[pair + 1] + backward[pair + 1]
            weight = np.stack([i * forward[pair] + field.change[i, j] + j * ahead for i in (0, 1) for j in (0, 1)])
            weight = np.exp(weight - weight.max(axis=0))
            expected = (weight / weight.sum(axis=0)).sum(axis=1).reshape(2, 2)
            observed = np.bincount(2 * target[pair].astype(int) + target[pair + 1], minlength=4).reshape(2, 2)
            change = expected - observed
            change_squares += change * change
            field.change -= 0.3 * rate * change / np.sqrt(change_squares)
    return field


def toxic_scores(docs: DataFrame, field: ChainField, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``spans`` (start and end in code points, end exclusive) for every row.

    NULL texts and texts without words score 0 and have no spans.  Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                scores, spans = shared.value.scores(texts)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores), pa.array(spans, span)], [key, "score", "spans"])

    docs = docs.select(key, "text")
    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(score, f"`{key}` {kind}, score double, spans array<struct<start: bigint, end: bigint>>")


def without_toxic(docs: DataFrame, field: ChainField, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``most``, all columns unchanged.  NULL texts and texts without words score 0 and stay."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                yield rows.filter(pa.array(shared.value.scores(texts)[0] < most))

    return docs.mapInArrow(keep, docs.schema)
