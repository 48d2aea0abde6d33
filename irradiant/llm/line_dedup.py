"""Removal of passages that repeat across documents, found by content-defined chunks of lines.

A passage is a stretch of whole lines with at least so many words; lines
without words do not count.  It goes wherever it occurs, except for its first
place in the corpus, and so the first occurrence of every line stays.

1. Each document becomes a list of line hashes, a small part of its size.
2. Rolling hashes over pairs of lines choose where a chunk ends, so a passage has
   the same chunks whatever surrounds it.  Long lines stand alone.  Chunks are
   short enough that every passage holds a whole one.
3. Where a chunk repeats, the passages around it are compared line by line.
4. Lines of repeated passages are compared by their bytes before anything goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from irradiant.llm.tables import stored
from irradiant.llm.text import HASH_BASE, mix

# A passage of more lines than this has a whole chunk inside, however short its lines are.
FEW_LINES = 6


def chunk_bounds(hashes: np.ndarray, words: np.ndarray, alone: int) -> np.ndarray:
    """First line of every chunk, and the number of lines.  Lines of ``alone`` words are chunks of their own.

    Two short lines stay together if the rolling hash of the pair exceeds those
    of the pairs before and after it.  No two pairs in a row do, so a chunk has
    at most two lines.
    """
    pairs = mix(hashes[:-1] * np.uint64(HASH_BASE) + hashes[1:])
    joined = np.zeros(len(pairs), bool)
    joined[1:-1] = (pairs[1:-1] > pairs[:-2]) & (pairs[1:-1] > pairs[2:])
    joined &= np.maximum(words[:-1], words[1:]) < alone
    return np.concatenate(([0], np.flatnonzero(~joined) + 1, [len(hashes)]))


def shortest_passages(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and line after the last of the shortest passages from each line on and up to each line.

    Together they cover every passage of ``min_words`` words, and lie inside it.
    """
    sums, n = np.concatenate(([0], np.cumsum(words))), len(words)
    stops = np.searchsorted(sums, sums[:-1] + min_words)
    starts = np.searchsorted(sums, sums[1:] - min_words, "right") - 1
    onward, back = np.flatnonzero(stops <= n), np.flatnonzero(starts >= 0)
    both = np.unique(np.concatenate((onward * (n + 1) + stops[onward], starts[back] * (n + 1) + back + 1)))
    return both // (n + 1), both % (n + 1)


def _line_hashes(docs: DataFrame) -> DataFrame:
    """``doc`` with the number, words and hash of each line that has words; documents without any are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                lines = (text.as_py() or "").split("\n")
                if own := [(n, words, line) for n, line in enumerate(lines) if (words := len(line.split()))]:
                    numbers, words, lines = zip(*own, strict=True)
                    rows.append(i)
                    found.append((numbers, words, np.array([xxhash.xxh64_intdigest(line) for line in lines], np.uint64).view(np.int64)))
            if rows:
                columns = [pa.array(c, pa.list_(k)) for c, k in zip(zip(*found, strict=True), (pa.int32(), pa.int32(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], ["doc", "numbers", "words", "hashes"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, numbers array<int>, words array<int>, hashes array<long>")


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    """Each list of a list column without NULLs."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def _chunks(lines: DataFrame, alone: int) -> DataFrame:
    """``doc``, ``start``, ``stop`` (places among its lines with words) and ``chunk`` (a hash) of every chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words, hashes in zip(_lists(batch.column("words")), _lists(batch.column("hashes")), strict=True):
                hashes = hashes.view(np.uint64)
                bounds = chunk_bounds(hashes, words, alone)
                start, stop = bounds[:-1], bounds[1:]
                found.append((start, stop, np.where(stop - start > 1, mix(hashes[start] * np.uint64(HASH_BASE) + hashes[stop - 1]), hashes[start])))
            if found:
                owner = batch.column("doc").take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
                start, stop, chunk = (np.concatenate(c) for c in zip(*found, strict=True))
                columns = [pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(chunk.view(np.int64))]
                yield pa.RecordBatch.from_arrays([owner, *columns], ["doc", "start", "stop", "chunk"])

    return lines.mapInArrow(run, f"doc {lines.schema['doc'].dataType.simpleString()}, start int, stop int, chunk long")


def _passages(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest passages around the repeated ``chunks`` of each document, with their line hashes as ``passage``.

    ``start`` and ``stop`` are line numbers, ``word`` and ``end_word`` count the document's words before them.
    """
    kinds = pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())
    names = ["start", "stop", "word", "end_word", "passage"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = (_lists(batch.column(c)) for c in ("numbers", "words", "hashes"))
            for i, (numbers, words, hashes) in enumerate(zip(*lists, strict=True)):
                # the nearest end of a repeated chunk that starts at a line or later
                ends = np.full(len(words) + 1, len(words) + 1)
                for chunk in batch.column("chunks")[i].as_py():
                    ends[chunk["start"]] = chunk["stop"]
                ends = np.minimum.accumulate(ends[::-1])[::-1]
                start, stop = shortest_passages(words, min_words)
                around = ends[start] <= stop
                start, stop = start[around], stop[around]
                if len(start):
                    sums = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
                    found = numbers[start], numbers[stop - 1] + 1, sums[start], sums[stop], [hashes[a:b] for a, b in zip(start, stop, strict=True)]
                    owner = batch.column("doc").take(pa.array(np.full(len(start), i)))
                    yield pa.RecordBatch.from_arrays([owner, *map(pa.array, found, kinds)], ["doc", *names])

    return lines.mapInArrow(run, f"doc {lines.schema['doc'].dataType.simpleString()}, start int, stop int, word long, end_word long, passage array<long>")


def repeated_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Repeated passages of each ``doc``, by line hashes: ``seen`` holds all of them, ``cuts`` those that go, merged.

    ``docs`` has ``doc`` and ``text``.  ``cut_words`` counts the words that go.
    """
    lines = stored(_line_hashes(docs), "line-hashes")
    # a passage of few lines has one of so many words
    chunks = _chunks(lines, -(-min_words // FEW_LINES))
    repeated = stored(chunks.groupBy("chunk").agg(F.count("*").alias("uses")).filter("uses > 1").select("chunk"), "repeated-chunks")
    hits = chunks.join(repeated, "chunk").groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("chunks"))
    passages = stored(_passages(lines.join(hits, "doc"), min_words), "passages")

    place = F.struct("doc", "start", "stop")
    firsts = passages.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    # the rows of one document repeat if the document does
    found = passages.join(firsts.select("passage", "first"), "passage").drop("passage").distinct()
    # a passage that overlaps its own first place stays with it
    found = stored(found.withColumn("later", (F.col("doc") != F.col("first.doc")) | (F.col("start") >= F.col("first.stop"))), "repeated-passages")
    order = W.partitionBy("doc").orderBy("start", "stop")
    new = F.coalesce((F.max("end_word").over(order.rowsBetween(W.unboundedPreceding, -1)) < F.col("word")).cast("int"), F.lit(1))
    runs = found.filter("later").withColumn("new", new).withColumn("run", F.sum("new").over(order)).groupBy("doc", "run")
    runs = runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop"), (F.max("end_word") - F.min("word")).alias("words"))
    cuts = runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"), F.sum("words").alias("cut_words"))
    return found.groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("seen")).join(cuts, "doc", "left")


def _differing(texts: DataFrame) -> DataFrame:
    """``doc`` of the documents in which a line of a ``seen`` passage shares its hash with other bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, seen) in enumerate(zip(batch.column("text"), batch.column("seen"), strict=True)):
                lines = text.as_py().split("\n")
                own = [lines[n] for n in sorted({n for s in seen.as_py() for n in range(s["start"], s["stop"])})]
                owner = batch.column("doc").take(pa.array(np.full(len(own), i)))
                yield pa.RecordBatch.from_arrays([owner, pa.array([xxhash.xxh64_intdigest(x) for x in own], pa.uint64()).view(pa.int64()), pa.array(own, pa.string())], ["doc", "hash", "line"])

    lines = texts.mapInArrow(run, f"doc {texts.schema['doc'].dataType.simpleString()}, hash long, line string")
    several = lines.groupBy("hash", "line").count().groupBy("hash").count().filter("count > 1").select("hash")
    return lines.select("doc", "hash").join(stored(several, "differing-lines"), "hash").select("doc").distinct()


def _without_lines(text: Column, cuts: Column) -> Column:
    """``text`` without the lines of ``cuts`` (``start``, ``stop``), which are sorted and do not overlap."""

    def kept(lines: Column) -> Column:
        def before(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(cuts, i - 1)["stop"], F.lit(0))
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.concat(cuts["start"], F.array(F.size(lines))), before)), "\n")

    # the text is split once, as the only element of an array
    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def without_repeated_passages(docs: DataFrame, min_words: int, key: str = "doc_id", removed: str | None = None) -> DataFrame:
    """All rows of ``docs``; ``text`` lacks the passages that occur earlier, in order of key and line.

    ``removed`` names a column for the number of words taken out; it replaces
    one of that name.  A text that only repeats others becomes empty, a NULL
    text stays NULL.  Rows equal in key and text are one document, and keep
    the same passages.  Should two different lines share a hash, documents
    that hold either in a repeated passage stay as they are.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("text")).alias("doc")
    found = stored(repeated_passages(docs.select(doc, "text"), min_words), "cuts")
    # documents with repeats grow with the corpus, so they are never broadcast
    texts = stored(docs.select(doc, F.struct(*docs.columns).alias("row")).join(found.hint("merge"), "doc", "left"), "texts-and-cuts")
    differing = stored(_differing(texts.filter("seen IS NOT NULL").select("doc", "row.text", "seen")), "differing-documents")
    joined = texts.join(differing.withColumn("differs", F.lit(True)), "doc", "left")
    cut = F.col("cuts").isNotNull() & F.col("differs").isNull()
    text = F.when(cut, _without_lines(F.col("row.text"), F.col("cuts"))).otherwise(F.col("row.text")).alias("text")
    columns = [text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != removed]
    if removed:
        columns.append(F.when(cut, F.col("cut_words")).otherwise(F.lit(0)).alias(removed))
    return joined.select(columns)
