"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each over another projection and shifted grid.  Spark range-partitions
and sorts the rows by curve position.  A query's neighbours on each curve are
compared in full, and the best of all curves are merged.  That gives every
query a distance within which its nearest vectors must lie.

Curves alone miss neighbours when vectors spread evenly over many dimensions.
So the queries then pass, in blocks of bounded size, over the vectors in curve
order: a stretch of the curve is skipped by those queries that are farther from
its bounding box than the distance they already have, and compared otherwise.
The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from irradiant.llm.tables import stored
from irradiant.session import run_folder

CURVES = 3
AXES, BITS = 6, 10
# Rows on either side of a query that are compared on each curve.
WINDOW = 256
# Queries that are sent to every task at once, and vectors that they meet at once.
QUERY_BLOCK, STRETCH = 2048, 2048
# Vectors from which the number of dimensions and the grid are taken.
FIT_ROWS = 5_000


def vectors_of(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector (``dims`` finite numbers, not all zero), and those vectors in double precision."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False)
    flat = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    good = np.isfinite(flat).all(axis=1) & flat.any(axis=1)
    usable = fits.to_numpy(zero_copy_only=False).copy()
    usable[usable] = good
    return usable, flat[good]


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (a row each), after Skilling's transposition."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & high) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            out = out << 1 | (axis >> level & 1)
    return out


def closest(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest of some vectors, without the query's own row; ties by id."""
    away = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    order = np.lexsort((ids, away))[: k + 1]
    order = order[ids[order] != own][:k]
    return ids[order], away[order]


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    none = [np.zeros(0)]
    columns = (
        np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
        np.concatenate([i for _, i, _ in found] or none), np.concatenate([d for _, _, d in found] or none),
    )
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    # a pair may be found on several curves
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, every: int, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row whose ``key`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance; ties go to the smaller key.  Vectors that are NULL,
    zero, not finite or of another length than most take no part, nor do rows
    without a key.  Rows that repeat a key count as one, with the smallest of
    their vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).dropna()
    sample = rows.select("vector").filter(F.size("vector") > 0).limit(FIT_ROWS).toArrow()["vector"].combine_chunks()
    pair_schema = "query_id long, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = pc.value_counts(pc.list_value_length(sample)).to_pylist()
    dims = max(lengths, key=lambda x: (x["counts"], x["values"]))["values"]
    fitted = vectors_of(sample, dims)[1]
    axes = min(AXES, dims)
    rng = np.random.default_rng(5)
    planes = [np.linalg.qr(rng.normal(size=(dims, dims)))[0][:, :axes] for _ in range(CURVES)]
    grids = []
    for plane in planes:
        flat = fitted @ plane if len(fitted) else np.zeros((1, axes))
        width = 8 * flat.std(axis=0) + 1e-12
        grids.append((flat.mean(axis=0) - width * rng.uniform(0.4, 0.6, axes), width))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(vectors_of(batch.column(1), dims)[0]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = vectors_of(batch.column(1), dims)[1]
            for curve, (plane, (low, width)) in enumerate(zip(planes, grids, strict=True)):
                cells = np.clip((values @ plane - low) / width * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
                place = hilbert_positions(cells, BITS)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), curve, np.int32)), pa.array(place), *batch.columns], ["curve", "place", "id", "vector"])

    kind = rows.schema["vector"].dataType.simpleString()
    # copies of a row would take the places of other neighbours
    rows = rows.mapInArrow(usable, rows.schema).groupBy("id").agg(F.min("vector").alias("vector"))
    placed = rows.mapInArrow(place, f"curve int, place long, id long, vector {kind}").repartitionByRange("curve", "place", "id")
    placed = stored(placed.sortWithinPartitions("curve", "place", "id"), "curves")

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            own = (batch.column(0).to_numpy(), batch.column(2).to_numpy(), vectors_of(batch.column(3), dims)[1])
            held = own if held is None else tuple(np.concatenate((a[-2 * WINDOW :], b)) for a, b in zip(held, own, strict=True))
            curves, ids, values = held
            found = []
            for i in np.flatnonzero(ids % every == 0):
                near = slice(max(0, i - WINDOW), i + WINDOW + 1)
                same = curves[near] == curves[i]
                found.append((ids[i], *closest(values[i], ids[i], values[near][same], ids[near][same], k)))
            yield _pairs(found)

    found = stored(_best(placed.mapInArrow(along, pair_schema), k), "curve-neighbours")
    reach = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reach"))
    first = placed.filter("curve = 0")
    queries = first.filter(F.col("id") % every == 0).join(reach, "id", "left")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = stored(queries.select("id", "vector", "reach", F.pmod(F.xxhash64("id"), F.lit(2 * blocks)).alias("block")), "queries")
    folder = run_folder(spark, "neighbours")
    found.select("query_id", "vec_id", "score").write.parquet(folder)
    for block in range(2 * blocks):
        own = queries.filter(F.col("block") == block).toArrow().combine_chunks()
        if own.num_rows:
            search = _search(spark.sparkContext.broadcast(own), planes[0], dims, k)
            first.select("id", "vector").mapInArrow(search, pair_schema).write.mode("append").parquet(folder)
    best = _best(spark.read.schema(pair_schema).parquet(folder), k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _search(block, plane: np.ndarray, dims: int, k: int):
    """A task that compares a block of queries with every vector that may be within their reach."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = block.value
        keys, reach = own["id"].to_numpy(), pc.fill_null(own["reach"], np.inf).to_numpy()
        queries = vectors_of(own["vector"].combine_chunks(), dims)[1]
        flat, squares = queries @ plane, (queries**2).sum(axis=1)
        for batch in batches:
            for at in range(0, batch.num_rows, STRETCH):
                part = batch.slice(at, STRETCH)
                ids, vectors = part.column(0).to_numpy(), vectors_of(part.column(1), dims)[1]
                box = vectors @ plane
                outside = np.maximum(0, np.maximum(box.min(axis=0) - flat, flat - box.max(axis=0)))
                near = np.flatnonzero(np.sqrt((outside**2).sum(axis=1)) <= reach * (1 + 1e-9) + 1e-9)
                rough = squares[near, None] + (vectors**2).sum(axis=1) - 2 * queries[near] @ vectors.T
                # the rough distance errs by rounding only; what passes is measured exactly
                close = rough <= (reach[near] ** 2 * (1 + 1e-9) + 1e-9 * (1 + squares[near]))[:, None]
                yield _pairs([(keys[q], *closest(queries[q], keys[q], vectors[hit], ids[hit], k)) for q, hit in zip(near, close, strict=True) if hit.any()])

    return search
