"""Connected components of a large graph by alternating stars.

Each round first links every node's larger neighbours to its smallest one,
then its smaller neighbours likewise.  The edges turn into stars around each
component's smallest node within a few rounds, also for long chains.  A node's
neighbours are never gathered: they are reduced to a minimum, which is joined
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irradiant.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    linked = down.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node of ``edges`` (``a``, ``b``) but that smallest one.

    Edges from a node to itself and edges with a NULL end are ignored.
    """
    edges = stored(edges.select("a", "b").filter("a != b"), "components")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        edges = stored(_small_star(_large_star(edges)), "components")
