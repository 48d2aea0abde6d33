"""Document quality from supervised subword embeddings.

Every word and every run of three to five bytes has a learned vector, found by
hashing.  A document is the average of its vectors, and a softmax layer turns
the average into class probabilities.  Vectors and layer are trained by
stochastic gradient descent on a bounded sample of labelled documents.

For scoring, the softmax layer is multiplied into the vectors once, so that a
text costs one table lookup per word and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from irradiant.llm.text import Texts, range_sums, text_blocks

BUCKETS = 1 << 18
# A word that repeats the one before it, whatever the word.
REPEATED_WORD = 0
GRAM_MIX = np.uint32(0x9E3779B1)


def feature_runs(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all features of one kind, with the first and the last of each text."""
    starts, ends, first = texts.words()
    words = texts.hashes(starts, ends)
    buckets = (words >> np.uint64(46)).astype(np.int32)
    buckets[1:][words[1:] == words[:-1]] = REPEATED_WORD
    yield buckets, first[:-1], first[1:]
    four = texts.grams()
    fifth = np.concatenate((texts.data[4:], np.zeros(4, np.uint8)))[: len(four)].astype(np.uint32)
    for size, grams in ((3, four << np.uint32(8)), (4, four ^ np.uint32(0x5BD1E995)), (5, four * np.uint32(31) + fifth)):
        grams = grams * GRAM_MIX
        grams ^= grams >> np.uint32(15)
        yield (grams * GRAM_MIX >> np.uint32(14)).astype(np.int32), texts.bounds[:-1], texts.bounds[1:] - size + 1


@dataclass
class SubwordClassifier:
    """``weights``: for each class the score of every bucket; ``bias``: for each class."""

    classes: list
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Class probabilities, a row for each text; an empty text gets those of the bias."""
        totals, counts = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
        for buckets, first, last in feature_runs(texts):
            counts += np.maximum(last - first, 0)
            for k, weights in enumerate(self.weights):
                totals[:, k] += range_sums(weights[buckets], first, last)
        return softmax(totals / np.maximum(counts, 1)[:, None] + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_classifier(sample: pa.Table, classes: list, dims: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 7) -> SubwordClassifier:
    """Fit on ``sample`` (``text``, ``label``).  Without rows for two classes, all classes are equally likely."""
    labels = np.array([classes.index(x) for x in sample["label"].to_pylist()], int)
    if len(np.unique(labels)) < 2:
        return SubwordClassifier(classes, np.zeros((len(classes), BUCKETS), np.float32), np.zeros(len(classes)))
    documents = []
    for batch in sample.combine_chunks().to_batches():
        for _, texts in text_blocks(batch):
            runs = list(feature_runs(texts))
            for i in range(len(texts)):
                buckets = np.concatenate([b[first[i] : max(first[i], last[i])] for b, first, last in runs])
                found, counts = np.unique(buckets, return_counts=True)
                documents.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    # running squares of the gradients scale each step, as features differ much in frequency
    squares = np.full(BUCKETS, 1e-8, np.float32)
    layer, layer_squares = rng.normal(0, 1, (dims, len(classes))).astype(np.float32), np.full((dims, len(classes)), 1e-8)
    bias = np.zeros(len(classes), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(documents)):
            found, shares = documents[i]
            mean = shares @ vectors[found]
            error = softmax(mean @ layer + bias)
            error[labels[i]] -= 1
            back = layer @ error
            squares[found] += (shares * shares) * (back @ back)
            vectors[found] -= (step * shares / np.sqrt(squares[found]))[:, None] * back
            slope = np.outer(mean, error)
            layer_squares += slope * slope
            layer -= (0.1 * step * slope / np.sqrt(layer_squares)).astype(np.float32)
            bias -= 0.01 * step * error
    return SubwordClassifier(classes, np.ascontiguousarray((vectors @ layer).T), bias)


def classify(docs: DataFrame, model: SubwordClassifier, wanted: object, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``, the probability of class ``wanted``, for every row of ``docs``.

    NULL texts count as empty.  Other columns of ``docs`` are not read.
    """
    shared, column = docs.sparkSession.sparkContext.broadcast(model), model.classes.index(wanted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(shared.value.probabilities(texts)[:, column])], [key, "score"])

    docs = docs.select(key, "text")
    return docs.mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
