"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of the document's word shingles.  Documents link when their
fingerprints differ in few bits, and linked documents form groups.

Only distinct fingerprints are compared.  They are dealt to shards by the bits
of two out of ``distance + 2`` blocks: with at most ``distance`` differing
bits, two blocks at least are equal, so any two linked fingerprints meet in
some shard.  A shard is searched with a BK-tree, whose children are keyed by
their distance to the parent, so that a search follows only the edges whose key
is within ``distance`` of the query's own.  Trees stay in the task that holds
their shard, as their total size has no bound.  Each shard gives one link per
fingerprint, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irradiant.llm.components import connected_components
from irradiant.llm.tables import stored

HASH_SEED = 42
# Words whose shingles are hashed at once, which bounds the memory for a long text.
STRETCH = 1 << 16
BYTE_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])
# Points times queries up to which a branch is compared directly.
DIRECT = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, A-Z in lower case; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    votes, total = np.zeros((8, 8), np.int64), 0
    for at in range(0, max(1, len(words) - shingle + 1), STRETCH):
        part = words[at : at + STRETCH + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            votes[k] += np.bincount(column, minlength=256) @ BYTE_BITS
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``text_hash`` and ``fingerprint`` (a long that holds the 64 bits) for every row; a NULL text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints)], [key, "text_hash", "fingerprint"])

    docs = docs.select(key, F.xxhash64("text").alias("text_hash"), "text")
    return docs.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, text_hash long, fingerprint long")


def tree_links(points: np.ndarray, distance: int) -> np.ndarray:
    """For each of some distinct fingerprints the index of a representative; linked ones, also over others, have the same.

    The tree is walked as it is built: a branch holds the points at one
    distance from its parent, together with the queries that may link to them.
    """
    parent = np.arange(len(points))

    def unite(group: np.ndarray) -> None:
        roots = parent[group]
        while (parent[roots] != roots).any():
            roots = parent[roots]
        parent[roots] = parent[group] = roots.min()

    branches = [(parent.copy(), parent.copy())]
    while branches:
        inside, queries = branches.pop()
        if len(inside) * len(queries) <= DIRECT:
            near = np.bitwise_count(points[inside][:, None] ^ points[queries]) <= distance
            for k in np.flatnonzero(near.sum(axis=1) > 1):
                unite(queries[near[k]])
            continue
        root, rest = inside[0], inside[1:]
        away = np.bitwise_count(points[queries] ^ points[root]).astype(int)
        unite(queries[away <= distance])
        keys = np.bitwise_count(points[rest] ^ points[root]).astype(int)
        for k in np.unique(keys):
            branches.append((rest[keys == k], queries[abs(away - k) <= distance]))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def _shard_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links (``a``, ``b``) of each run of equal ``shard`` in rows that are sorted by it; a run may span batches."""

    def links(shards: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(shards)) + 1
        a, b = [], []
        for start, stop in zip((0, *edges), (*edges, len(shards)), strict=True):
            if stop - start > 1:
                own = points[start:stop]
                parent = tree_links(own.view(np.uint64), distance)
                linked = parent != np.arange(len(own))
                a.append(own[linked])
                b.append(own[parent[linked]])
        none = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a or none)), pa.array(np.concatenate(b or none))], ["a", "b"])

    shards, points = [], []
    for batch in batches:
        shard, point = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(shard):
            continue
        # all but the last run of a batch are complete
        last = int(np.searchsorted(shard, shard[-1]))
        if last:
            yield links(np.concatenate([*shards, shard[:last]]), np.concatenate([*points, point[:last]]))
            shards, points = [], []
        elif shards and shards[-1][-1] != shard[0]:
            yield links(np.concatenate(shards), np.concatenate(points))
            shards, points = [], []
        shards.append(shard[last:])
        points.append(point[last:])
    if shards:
        yield links(np.concatenate(shards), np.concatenate(points))


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every two distinct ``fingerprint`` values differing in at most ``distance`` bits."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(one | two)))) for k, (one, two) in enumerate(combinations(blocks, 2))]
    sharded = prints.select("fingerprint").distinct().select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")
    sharded = sharded.repartition("shard").sortWithinPartitions("shard")
    return sharded.mapInArrow(lambda batches: _shard_links(batches, distance), "a long, b long")


def _grouped(docs: DataFrame, shingle: int, distance: int, key: str) -> DataFrame:
    """``fingerprints`` of ``docs`` with ``group``, a fingerprint that all rows of a group share, and its smallest key as ``component_id``."""
    prints = stored(fingerprints(docs, shingle, key), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min(key).alias("smallest"))
    groups = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    smallest = smallest.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    least = smallest.groupBy("group").agg(F.min("smallest").alias("component_id"))
    named = stored(smallest.select("fingerprint", "group").join(least, "group"), "fingerprint-groups")
    return prints.join(named.select("fingerprint", "group", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int, distance: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key of the row's group, for every row of ``docs``.

    Rows with equal fingerprints are one group, those without words included.
    A group whose keys are all NULL has a NULL ``component_id``.
    """
    return _grouped(docs, shingle, distance, key).select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, distance: int, key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each group, that of its smallest key, all columns unchanged; rows with a NULL key stay.

    Different texts may share a key: each is judged by its own group, and of
    those with a group's smallest key the one with the smallest hash stays.
    Of rows equal in key and text one stays.
    """
    rows = _grouped(docs, shingle, distance, key).filter(F.col(key).isNotNull())
    # one entry for each key and text; only a group's smallest key can stay
    texts = stored(rows.groupBy(key, "text_hash", "group", "component_id").agg(F.count("*").alias("uses")), "keyed-texts")
    least = texts.filter(F.col(key) == F.col("component_id"))
    first = least.groupBy("group").agg(F.min("text_hash").alias("first"))
    least = least.join(first, "group").withColumn("stays", F.col("text_hash") == F.col("first"))
    others = texts.filter(F.col(key) != F.col("component_id")).withColumn("stays", F.lit(False))
    judged = least.filter("not stays or uses > 1").drop("first").unionByName(others)
    judged = stored(judged.select(F.struct(F.col(key).alias("key"), F.col("text_hash").alias("text")).alias("row"), "stays"), "copies")
    row = F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("text"))
    kept = docs.join(judged, row == judged["row"], "left_anti").select(docs.columns)
    repeated = judged.filter("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, row == repeated["row"], "left_semi").select(docs.columns).dropDuplicates([key, "text"]))
