"""Distances to a small, fixed set of centroids as column expressions.

Centroids are few (one per region) and their count does not grow with the
data, so they are inlined as literals: every row is scored by one projection,
with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from irradiant.columns import COORDS

# Centroid lists are held on the driver and inlined into plans; refuse any
# table larger than this.
MAX_CENTROIDS = 1000

Centroid = tuple[int, float, float]


def collect_centroids(centroids: DataFrame, id_col: str = "cluster_id") -> list[Centroid]:
    """Bring a centroid table ``(id, coord1, coord2)`` to the driver, checking its size."""
    rows = centroids.select(id_col, *COORDS).limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids")
    if not rows:
        raise ValueError("no centroids")
    out = sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)
    if len({c[0] for c in out}) != len(out):
        raise ValueError("centroid ids repeat")
    return out


def distance(x: Column, y: Column, cx: float, cy: float) -> Column:
    dx = x - F.lit(cx)
    dy = y - F.lit(cy)
    return F.sqrt(dx * dx + dy * dy)


def nearest_centroid(x: Column, y: Column, cents: Sequence[Centroid]) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centroid; ties go to the lower id.

    NULL when either coordinate is NULL.
    """
    candidates = [
        F.struct(distance(x, y, cx, cy).alias("distance"), F.lit(cid).cast("int").alias("cluster"))
        for cid, cx, cy in cents
    ]
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    return F.when(x.isNotNull() & y.isNotNull(), best)


def centroid_ratios(
    df: DataFrame, cents: Sequence[Centroid], x: str = COORDS[0], y: str = COORDS[1]
) -> DataFrame:
    """Add ``cluster_{i}_ratio = 1 / (1 + d)^2`` for the distance ``d`` to each centroid.

    Ratios use the row's own coordinates and are not normalised; they are
    NULL when a coordinate is missing.
    """
    cx, cy = F.col(x), F.col(y)
    located = cx.isNotNull() & cy.isNotNull()
    return df.withColumns(
        {
            f"cluster_{cid}_ratio": F.when(
                located, F.lit(1.0) / F.pow(F.lit(1.0) + distance(cx, cy, ax, ay), 2)
            )
            for cid, ax, ay in cents
        }
    )


def ratio_columns(cents: Sequence[Centroid]) -> list[str]:
    return [f"cluster_{cid}_ratio" for cid, _, _ in cents]
