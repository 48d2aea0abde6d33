"""Packing tokenised documents into training sequences of equal attention cost.

A document of ``n`` tokens costs ``n + n * n / (6 * hidden)``: the matrix
products of a transformer grow with its length, attention with its square.
Documents are taken from the costliest down, and each goes to the sequence
with the lowest cost so far that has room for it, so that no training step
waits for a sequence of a few long documents.

Documents longer than a sequence give full ones first.  The sequences of a
block of documents have room for exactly its tokens: full length each, and the
rest as powers of two.  Only a document that fits nowhere whole is cut, so no
sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from irradiant.llm.text import Texts, text_blocks

# Text that is packed together, and words whose tokens a Python worker remembers from block to block.
BLOCK_BYTES = 1 << 22
KNOWN_WORDS = 1 << 20
# Words tokenised in one string, and what stands between them: no text's word is this byte alone but one that is looked up apart.
CHUNK_WORDS, MARK = 256, b"\x00"
# Model width that weighs attention against the other work for a token.
HIDDEN = 4096
PIECES_A_BATCH = 1 << 16


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of consecutive ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class WordTokens:
    """Token ids of texts, each distinct word tokenised once; for tokenizers that treat white space as nothing but a border."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.by_word = self._ids("a b") == self._ids("a") + self._ids("\n b ")
        mark = self._ids(MARK.decode())
        self.mark = mark[0] if len(mark) == 1 else None
        self.known: dict[bytes, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self, words: list[bytes]) -> None:
        """Drop the words learned last; the first ones stay, frequent words among them."""
        for word in words:
            del self.known[word]
        many = len(self.known)
        self.starts, self.lengths = self.starts[:many], self.lengths[:many]
        self.ids = self.ids[: int(self.lengths.sum())]

    def _learn(self, words: list[bytes]) -> None:
        plain = [w for w in words if self.mark is not None and MARK not in w]
        odd = [w for w in words if self.mark is None or MARK in w]
        ids, lengths = [], []
        for i in range(0, len(plain), CHUNK_WORDS):
            joined = (b" %b " % MARK).join(plain[i : i + CHUNK_WORDS]).decode()
            found = np.array([*self._ids(joined), self.mark], np.uint32)
            ends = np.flatnonzero(found == self.mark)
            lengths.append(np.diff(ends, prepend=-1) - 1)
            ids.append(np.delete(found, ends))
        for word in odd:
            found = np.array(self._ids(word.decode()), np.uint32)
            lengths.append(np.array([len(found)]))
            ids.append(found)
        self.known.update(zip(plain + odd, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.lengths = np.concatenate([self.lengths, *lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.concatenate([self.ids, *ids])

    def of_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each."""
        if not self.by_word:
            raw, bounds = texts.raw.tobytes(), texts.bounds
            each = [np.array(self._ids(raw[a : b - 1].decode()), np.uint32) for a, b in zip(bounds, bounds[1:])]
            return np.concatenate([np.zeros(0, np.uint32), *each]), np.array([len(ids) for ids in each], np.int64)
        starts, ends, first = texts.words()
        letters = texts.raw[_spans(starts, ends - starts)]
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        place = np.array([self.known[w] for w in distinct], np.int64)[coded.indices.to_numpy()] if distinct else np.zeros(0, np.int64)
        lengths = self.lengths[place]
        ids = self.ids[_spans(self.starts[place], lengths)]
        if len(self.known) > KNOWN_WORDS:
            self._forget(new)
        return ids, np.diff(np.concatenate(([0], np.cumsum(lengths)))[first])


@lru_cache(maxsize=1)
def _word_tokens(model: str) -> WordTokens:
    return WordTokens(model)


def balanced(lengths: np.ndarray, capacity: int, hidden: int = HIDDEN) -> np.ndarray:
    """Pieces of documents with ``lengths``: rows of document, start, length, sequence and offset, by document and start.

    Sequences number ``0, 1, ...``; all are full, the last ones at a power of two.  Equal documents keep their order.
    """
    whole, rest = np.divmod(lengths, capacity)
    documents = np.repeat(np.arange(len(lengths)), whole)
    starts = _spans(np.zeros(len(lengths), np.int64), whole) * capacity
    sequences = np.arange(len(documents))
    full = np.stack([documents, starts, np.full_like(starts, capacity), sequences, np.zeros_like(starts)], axis=1)

    many, last = divmod(int(rest.sum()), capacity)
    room = np.array([capacity] * many + [1 << b for b in reversed(range(last.bit_length())) if last >> b & 1], np.int64)
    size, cost, pieces = room.copy(), np.zeros(len(room)), []
    for document in np.argsort(-rest, kind="stable"):
        left = int(rest[document])
        start = int(lengths[document]) - left
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            to = int(np.where(fits, cost, np.inf).argmin())
            length = min(left, int(room[to]))
            pieces.append((document, start, length, to + len(sequences), size[to] - room[to]))
            room[to] -= length
            cost[to] += length + length * length / (6 * hidden)
            start, left = start + length, left - length
    pieces = np.concatenate([full, np.array(pieces, np.int64).reshape(-1, 5)])
    return pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 1, hidden: int = HIDDEN, key: str = "doc_id") -> DataFrame:
    """All tokens of ``docs`` in sequences of ``capacity`` tokens: one row for each piece of a document.

    ``tokenizer`` is the path of a tokenizer file; each document is followed by the id ``end``.  A row has the
    document's ``key``, the piece's ``start`` and ``length`` in the document of ``doc_tokens`` ids, its place by
    ``sequence_id`` and ``offset``, and ``ids`` as unsigned 32-bit little-endian numbers.

    A NULL or empty text is its end alone.  Rows that repeat a key are packed apart.  Other columns are not read.  Each
    task packs what it reads, in blocks, so nothing is shuffled; sequence ids are unique but not consecutive.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence = _word_tokens(model), TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, texts in text_blocks(batch, "text", BLOCK_BYTES):
                ids, lengths = tokens.of_texts(texts)
                ids = np.insert(ids, np.cumsum(lengths), end)
                lengths = lengths + 1
                pieces = balanced(lengths, capacity, hidden)
                bounds = np.concatenate(([0], np.cumsum(pieces[:, 2])))
                for i in range(0, len(pieces), PIECES_A_BATCH):
                    part, cut = pieces[i : i + PIECES_A_BATCH], bounds[i : i + PIECES_A_BATCH + 1]
                    data = ids[cut[0] : cut[-1]].astype("<u4")
                    offsets = ((cut - cut[0]) * 4).astype(np.int32)
                    columns = [part[:, 1], part[:, 2], lengths[part[:, 0]], part[:, 3] + sequence, part[:, 4]]
                    binary = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(part[:, 0])), *map(pa.array, columns), binary], names)
                sequence += int(pieces[:, 3].max()) + 1

    names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
