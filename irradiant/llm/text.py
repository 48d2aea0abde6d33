"""All texts of an Arrow batch as one byte array, so that words and hashes are taken for many texts at once.

Python tasks read documents as Arrow batches.  ``text_blocks`` cuts a batch
into blocks of about 256 KB, which bounds the memory of a task whatever
the batch size; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# An odd base has an inverse modulo 2**64, so a substring's hash comes from two prefix sums.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII control characters, spaces and punctuation; everything else belongs to a word.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(HASH_BASE), run(pow(HASH_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * HASH_MIX
    return values ^ (values >> np.uint64(29))


class Texts:
    """Texts in UTF-8 with A-Z in lower case, each followed by one space.  A NULL text is empty."""

    def __init__(self, column: pa.Array):
        padded = pc.binary_join_element_wise(pc.fill_null(column, ""), "", " ").cast(pa.large_binary())
        _, offsets, data = padded.buffers()
        bounds = np.frombuffer(offsets, np.int64)[padded.offset : padded.offset + len(padded) + 1]
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.raw = raw[bounds[0] : bounds[-1]]
        self.data = LOWER[self.raw]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
        gap = np.concatenate(([True], separators[self.data]))
        gap[self.bounds] = True
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes in every batch."""
        size = 1 << max(16, int(len(self.data)).bit_length())
        powers, inverses = _powers(size)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts])

    def grams(self) -> np.ndarray:
        """The four bytes from every position on as one number, short at the end of the block."""
        wide = np.concatenate((self.data, np.zeros(3, np.uint8))).astype(np.uint32)
        return wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24


def text_blocks(batch: pa.RecordBatch, text: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive slices of ``batch`` with their texts, each of about ``block_bytes`` or one longer text."""
    column = batch.column(batch.schema.get_field_index(text))
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    row = 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield batch.slice(row, stop - row), Texts(column.slice(row, stop - row))
        row = stop


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range; an empty or reversed range gives 0."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, dtype=np.float64, out=sums[1:])
    return np.where(ends > starts, sums[np.maximum(ends, starts)] - sums[starts], 0.0)
