"""Site-level tables: locations, regions and their attachment to readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irradiant.columns import CLUSTER, COORDS, ROW_ID, SITE, TIME
from irradiant.functions.spatial import Centroid, nearest_centroid
from irradiant.functions.time import hour_bucket
from irradiant.operators.fill import HOT_BLOCK_ROWS, site_cut
from irradiant.operators.joins import attach


def require_coordinates(df: DataFrame) -> None:
    missing = [c for c in COORDS if c not in df.columns]
    if missing:
        raise ValueError(f"readings lack coordinate columns: {missing}")


def site_locations(readings: DataFrame) -> DataFrame:
    """Each site's earliest reading (smallest ``row_id``) that reports both coordinates.

    Output ``(pv_id, row_id, coord1, coord2)``; sites that never report both
    are absent.  NaN must already be NULL.  The minimum of a struct led by the
    unique ``row_id`` picks one whole row; it aggregates partially before the
    shuffle, so a site holding many rows costs no more than any other.
    """
    require_coordinates(readings)
    x, y = COORDS
    first = (
        readings.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(SITE)
        .agg(F.min(F.struct(ROW_ID, x, y)).alias("_loc"))
    )
    return first.select(SITE, "_loc.*")


def assign_clusters(locations: DataFrame, cents: Sequence[Centroid]) -> DataFrame:
    """Nearest centroid of each located site: ``(pv_id, coord1, coord2, cluster, distance)``."""
    x, y = COORDS
    best = nearest_centroid(F.col(x), F.col(y), cents)
    return locations.select(SITE, x, y, best.alias("_best")).select(
        SITE, x, y, F.col("_best.cluster").alias(CLUSTER), F.col("_best.distance").alias("distance")
    )


def site_clusters(readings: DataFrame, cents: Sequence[Centroid]) -> DataFrame:
    """``(pv_id, cluster)`` for every located site of ``readings``."""
    return assign_clusters(site_locations(readings), cents).select(SITE, CLUSTER)


def site_table(readings: DataFrame, cents: Sequence[Centroid], hot_block_rows: int = HOT_BLOCK_ROWS) -> DataFrame:
    """``(pv_id, cluster, _cut)`` for every site, from one partial aggregation over ``readings``.

    ``cluster`` is the nearest centroid of the site's earliest located reading
    (NULL for unlocated sites).  ``_cut`` tells how the site's rows are cut
    for gap fills, so that no block holds many more than ``hot_block_rows``.
    """
    require_coordinates(readings)
    x, y = COORDS
    located = F.col(x).isNotNull() & F.col(y).isNotNull()
    stats = readings.groupBy(SITE).agg(
        F.min(F.when(located, F.struct(ROW_ID, x, y))).alias("_loc"),
        F.count(F.lit(1)).alias("_n"),
        F.min(TIME).alias("_t0"),
        F.max(TIME).alias("_t1"),
    )
    best = nearest_centroid(F.col("_loc")[x], F.col("_loc")[y], cents)
    days = F.datediff(F.to_date("_t1"), F.to_date("_t0")) + 1
    return stats.select(SITE, best["cluster"].alias(CLUSTER), site_cut(F.col("_n"), days, hot_block_rows).alias("_cut"))


def with_site_cluster(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Give every reading its site's cluster; readings of unlocated sites get NULL."""
    return attach(readings, sites.select(SITE, CLUSTER), SITE, "left")


def reading_clusters(readings: DataFrame, cents: Sequence[Centroid]) -> DataFrame:
    """Readings with their site's cluster, its ``_cut`` for gap fills and hour bucket."""
    return attach(readings, site_table(readings, cents), SITE, "left").withColumn("hour", hour_bucket())


def unclustered_rows(readings: DataFrame) -> DataFrame:
    """Readings of sites that never report both coordinates."""
    located = site_locations(readings).select(SITE)
    return readings.join(located, SITE, "left_anti")


def cluster_membership(readings: DataFrame, cents: Sequence[Centroid], label: str = "nins") -> DataFrame:
    """Sites, readings and labelled readings per cluster, with unlocated sites as a NULL group.

    One partial aggregation per site gives its location and counts together;
    only one row per site is then grouped by cluster.
    """
    x, y = COORDS
    located = F.col(x).isNotNull() & F.col(y).isNotNull()
    per_site = readings.groupBy(SITE).agg(
        F.min(F.when(located, F.struct(ROW_ID, x, y))).alias("_loc"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(label).alias("n_labelled"),
    )
    best = nearest_centroid(F.col("_loc")[x], F.col("_loc")[y], cents)
    grouped = (
        per_site.select(best["cluster"].alias(CLUSTER), "n_rows", "n_labelled")
        .groupBy(CLUSTER)
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_labelled").alias("n_labelled"),
        )
    )
    spark = readings.sparkSession
    all_ids = spark.createDataFrame([(c[0],) for c in cents], f"{CLUSTER} int").union(
        spark.createDataFrame([(None,)], f"{CLUSTER} int")
    )
    return all_ids.join(grouped, all_ids[CLUSTER].eqNullSafe(grouped[CLUSTER]), "left").select(
        all_ids[CLUSTER],
        F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
    )
