"""Region jobs over the readings tables: clusters from given centroids and hourly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from irradiant.columns import CLUSTER, COORDS, HOUR, ROW_ID, SITE
from irradiant.functions.spatial import Centroid, centroid_ratios, collect_centroids, ratio_columns
from irradiant.functions.time import hour_bucket
from irradiant.operators import regional, sites
from irradiant.sources import tables


def _inputs(spark: SparkSession, tables_dir: str):
    return tables.readings(spark, tables_dir), collect_centroids(tables.centroids(spark, tables_dir))


def site_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest located reading of each training site."""
    missing = set(COORDS) - set(tables.read_stored(spark, tables_dir, "pv_readings").columns)
    if missing:
        raise ValueError(f"pv_readings lacks {sorted(missing)}")
    return sites.site_locations(tables.readings(spark, tables_dir))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest given centroid of each forecast site."""
    cents = collect_centroids(tables.centroids(spark, tables_dir))
    return sites.assign_clusters(sites.site_locations(tables.forecast_readings(spark, tables_dir)), cents)


def reading_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training reading with its site's cluster and hour."""
    readings, cents = _inputs(spark, tables_dir)
    return sites.reading_clusters(readings, cents).select(ROW_ID, SITE, HOUR, CLUSTER)


def unclustered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training readings of sites that never report a location."""
    return sites.unclustered_rows(tables.readings(spark, tables_dir)).select(ROW_ID, SITE, "time")


def cluster_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites and readings per given region, unlocated sites as their own group."""
    readings, cents = _inputs(spark, tables_dir)
    return sites.cluster_membership(readings, cents)


def cluster_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean UV index, irradiance and humidity per hour and region of the training readings."""
    readings, cents = _inputs(spark, tables_dir)
    return regional.cluster_hourly_means(sites.reading_clusters(readings, cents))


def training_means_wide(spark: SparkSession, tables_dir: str):
    readings, cents = _inputs(spark, tables_dir)
    wide = regional.cluster_means_wide(sites.reading_clusters(readings, cents), [c[0] for c in cents])
    return wide, cents


def cluster_means_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hour with every region's UV, irradiance and humidity means."""
    return training_means_wide(spark, tables_dir)[0]


def attach_cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast reading with the training means of all regions for its hour."""
    wide, cents = training_means_wide(spark, tables_dir)
    forecast = tables.forecast_readings(spark, tables_dir).select(ROW_ID, hour_bucket().alias(HOUR))
    out = regional.attach_cluster_means(forecast, wide)
    return out.select(ROW_ID, HOUR, *regional.wide_columns([c[0] for c in cents]))


def centroid_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closeness of every forecast reading to each given centroid."""
    cents = collect_centroids(tables.centroids(spark, tables_dir))
    forecast = tables.forecast_readings(spark, tables_dir).select(ROW_ID, *COORDS)
    return centroid_ratios(forecast, cents).select(ROW_ID, *ratio_columns(cents))


def regional_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each training reading: every region's mean for its hour and its closeness to each region."""
    readings, cents = _inputs(spark, tables_dir)
    ids = [c[0] for c in cents]
    clustered = sites.reading_clusters(readings, cents)
    wide = regional.cluster_means_wide(clustered, ids)
    out = regional.attach_cluster_means(clustered, wide)
    out = centroid_ratios(out, cents)
    return out.select(ROW_ID, SITE, HOUR, CLUSTER, *regional.wide_columns(ids), *ratio_columns(cents))




# ---- DuckDB SQL stating each result over the raw tables, used by the tests --------------------------

SITE_CLUSTERS_CTE = """
loc AS (
  SELECT pv_id, row_id, coord1, coord2 FROM (
    SELECT pv_id, row_id, coord1, coord2, row_number() OVER (PARTITION BY pv_id ORDER BY row_id) AS rn
    FROM pv_readings
    WHERE coord1 IS NOT NULL AND NOT isnan(coord1) AND coord2 IS NOT NULL AND NOT isnan(coord2))
  WHERE rn = 1),
sc AS (
  SELECT pv_id, cluster FROM (
    SELECT l.pv_id, c.cluster_id AS cluster,
           row_number() OVER (PARTITION BY l.pv_id ORDER BY
             sqrt((l.coord1 - c.coord1) * (l.coord1 - c.coord1) + (l.coord2 - c.coord2) * (l.coord2 - c.coord2)),
             c.cluster_id) AS rn
    FROM loc l CROSS JOIN pv_centroids c)
  WHERE rn = 1)
"""

SITE_LOCATIONS_SQL = f"WITH {SITE_CLUSTERS_CTE} SELECT pv_id, row_id, coord1, coord2 FROM loc"

CLUSTER_HOURLY_MEANS_SQL = f"""
WITH {SITE_CLUSTERS_CTE}
SELECT date_trunc('hour', r.time) AS hour, sc.cluster,
       avg(CASE WHEN isnan(uv_idx) THEN NULL ELSE uv_idx END) AS uv_idx,
       avg(CASE WHEN isnan(nins) THEN NULL ELSE nins END) AS nins,
       avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity
FROM pv_readings r JOIN sc USING (pv_id) GROUP BY 1, 2
"""

CLUSTER_MEMBERSHIP_SQL = f"""
WITH {SITE_CLUSTERS_CTE},
ids AS (SELECT cluster_id AS cluster FROM pv_centroids UNION ALL SELECT NULL),
per AS (SELECT sc.cluster, count(DISTINCT r.pv_id) AS n_sites, count(*) AS n_rows,
               count(CASE WHEN r.nins IS NOT NULL AND NOT isnan(r.nins) THEN 1 END) AS n_labelled
        FROM pv_readings r LEFT JOIN sc USING (pv_id) GROUP BY sc.cluster)
SELECT ids.cluster, coalesce(n_sites, 0) AS n_sites, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_labelled, 0) AS n_labelled
FROM ids LEFT JOIN per ON ids.cluster IS NOT DISTINCT FROM per.cluster
"""

READING_CLUSTERS_SQL = f"""
WITH {SITE_CLUSTERS_CTE}
SELECT r.row_id, r.pv_id, date_trunc('hour', r.time) AS hour, sc.cluster
FROM pv_readings r LEFT JOIN sc USING (pv_id)
"""

UNCLUSTERED_ROWS_SQL = f"""
WITH {SITE_CLUSTERS_CTE}
SELECT row_id, pv_id, time FROM pv_readings WHERE pv_id NOT IN (SELECT pv_id FROM loc)
"""


def site_kmeans(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """K-means regions of the training site locations.

    The fitted centroids, which are all of the model, are stored at
    ``model_path`` (by default in the run's own folder); ``saved_regions``
    reads them back to assign other sites.
    """
    from irradiant.models.kmeans import assign_and_refit, centroid_table, fit_site_kmeans
    from irradiant.session import run_folder
    from irradiant.sources.sinks import write_table

    locations = sites.site_locations(tables.readings(spark, tables_dir)).select(SITE, *COORDS)
    cents = fit_site_kmeans(locations, k, seed)
    folder = run_folder(spark, "site_kmeans")
    write_table(centroid_table(spark, cents), model_path or f"{folder}/centroids")
    out = assign_and_refit(locations, cents)
    write_table(out, f"{folder}/sites")
    return spark.read.parquet(f"{folder}/sites")


def saved_regions(spark: SparkSession, model_path: str) -> list[Centroid]:
    """Centroids that ``site_kmeans`` stored, as ``sites.assign_clusters`` takes them."""
    return collect_centroids(spark.read.parquet(model_path), CLUSTER)


_MEAN_MEASURES = ("uv_idx", "nins", "humidity")
_CLUSTER_IDS = range(10)

CLUSTER_MEANS_WIDE_SQL = f"""
WITH {SITE_CLUSTERS_CTE},
m AS ({CLUSTER_HOURLY_MEANS_SQL.split(SITE_CLUSTERS_CTE, 1)[1]})
SELECT hour,
       {", ".join(f"max(CASE WHEN cluster = {c} THEN {m} END) AS cluster_{c}_{m}" for c in _CLUSTER_IDS for m in _MEAN_MEASURES)}
FROM m GROUP BY hour
"""

ATTACH_CLUSTER_MEANS_SQL = f"""
WITH w AS ({CLUSTER_MEANS_WIDE_SQL})
SELECT t.row_id, date_trunc('hour', t.time) AS hour,
       {", ".join(f"w.cluster_{c}_{m}" for c in _CLUSTER_IDS for m in _MEAN_MEASURES)}
FROM pv_test_readings t LEFT JOIN w ON w.hour = date_trunc('hour', t.time)
"""

CENTROID_RATIOS_SQL = f"""
SELECT t.row_id,
       {", ".join(
           f"CASE WHEN t.coord1 IS NULL OR isnan(t.coord1) OR t.coord2 IS NULL OR isnan(t.coord2) THEN NULL "
           f"ELSE 1 / pow(1 + sqrt((t.coord1 - c{c}.coord1) * (t.coord1 - c{c}.coord1) "
           f"+ (t.coord2 - c{c}.coord2) * (t.coord2 - c{c}.coord2)), 2) END AS cluster_{c}_ratio"
           for c in _CLUSTER_IDS)}
FROM pv_test_readings t,
     {", ".join(f"(SELECT coord1, coord2 FROM pv_centroids WHERE cluster_id = {c}) c{c}" for c in _CLUSTER_IDS)}
"""

ASSIGN_CLUSTERS_SQL = """
WITH loc AS (
  SELECT pv_id, coord1, coord2 FROM (
    SELECT pv_id, coord1, coord2, row_number() OVER (PARTITION BY pv_id ORDER BY row_id) AS rn
    FROM pv_test_readings
    WHERE coord1 IS NOT NULL AND NOT isnan(coord1) AND coord2 IS NOT NULL AND NOT isnan(coord2))
  WHERE rn = 1),
d AS (
  SELECT l.pv_id, l.coord1, l.coord2, c.cluster_id,
         sqrt((l.coord1 - c.coord1) * (l.coord1 - c.coord1) + (l.coord2 - c.coord2) * (l.coord2 - c.coord2)) AS distance
  FROM loc l CROSS JOIN pv_centroids c)
SELECT pv_id, coord1, coord2, cluster_id AS cluster, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY pv_id ORDER BY distance, cluster_id) AS rn FROM d)
WHERE rn = 1
"""


def site_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each located site's reported coordinates wander from its first location.

    Per site: located readings, distinct coordinate pairs, the coordinate
    ranges and the largest distance (degrees) of any located reading from the
    site's earliest located reading.  Sites whose readings drift are the ones
    whose per-row closeness ratios vary.
    """
    from pyspark.sql import functions as F

    from irradiant.operators.joins import attach

    readings = tables.readings(spark, tables_dir)
    x, y = COORDS
    first = sites.site_locations(readings).select(SITE, F.col(x).alias("_x0"), F.col(y).alias("_y0"))
    located = readings.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(SITE, x, y)
    joined = attach(located, first, SITE, "inner")
    dx, dy = F.col(x) - F.col("_x0"), F.col(y) - F.col("_y0")
    return joined.groupBy(SITE).agg(
        F.count(F.lit(1)).alias("n_located"),
        F.count_distinct(x, y).alias("n_locations"),
        F.min(x).alias("coord1_min"), F.max(x).alias("coord1_max"),
        F.min(y).alias("coord2_min"), F.max(y).alias("coord2_max"),
        F.max(F.sqrt(dx * dx + dy * dy)).alias("max_drift"),
    )


def region_means_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and region: the sites and readings behind each hourly region mean."""
    from pyspark.sql import functions as F

    readings, cents = _inputs(spark, tables_dir)
    clustered = sites.reading_clusters(readings, cents).where(F.col(CLUSTER).isNotNull())
    per_site = clustered.groupBy(HOUR, CLUSTER, SITE).agg(F.count(F.lit(1)).alias("_n"))
    return per_site.groupBy(HOUR, CLUSTER).agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("_n").cast("bigint").alias("n_rows")
    )

SITE_DRIFT_SQL = f"""
WITH {SITE_CLUSTERS_CTE},
r AS (SELECT pv_id, coord1, coord2 FROM pv_readings
      WHERE coord1 IS NOT NULL AND NOT isnan(coord1) AND coord2 IS NOT NULL AND NOT isnan(coord2))
SELECT r.pv_id, count(*) AS n_located, count(DISTINCT (r.coord1, r.coord2)) AS n_locations,
       min(r.coord1) AS coord1_min, max(r.coord1) AS coord1_max,
       min(r.coord2) AS coord2_min, max(r.coord2) AS coord2_max,
       max(sqrt((r.coord1 - l.coord1) * (r.coord1 - l.coord1) + (r.coord2 - l.coord2) * (r.coord2 - l.coord2)))
         AS max_drift
FROM r JOIN loc l USING (pv_id) GROUP BY r.pv_id
"""

REGION_MEANS_SUPPORT_SQL = f"""
WITH {SITE_CLUSTERS_CTE}
SELECT date_trunc('hour', r.time) AS hour, sc.cluster, count(DISTINCT r.pv_id) AS n_sites, count(*) AS n_rows
FROM pv_readings r JOIN sc USING (pv_id) GROUP BY 1, 2
"""
