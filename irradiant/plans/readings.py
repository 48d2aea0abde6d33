"""Jobs over the readings tables: quality reports, the site split, time, sun and weather features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irradiant.columns import CLUSTER, COORDS, HOUR, LABEL, ROW_ID, SITE, TIME, WEATHER_COLUMNS
from irradiant.functions import solar, time as timefn, weather
from irradiant.functions.missing import present
from irradiant.functions.spatial import collect_centroids
from irradiant.functions.time import hour_bucket
from irradiant.operators import prepare, quality, sites, split
from irradiant.sources import tables


# ---- quality -------------------------------------------------------------------------------

def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of re-sent training readings, equal in every column but ``row_id``."""
    return quality.duplicate_groups(tables.read_table(spark, tables_dir, "pv_readings"))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training readings without re-sent copies, the first arrival of each kept."""
    return quality.drop_copies(tables.read_table(spark, tables_dir, "pv_readings"))


def site_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per training site and time, re-sent copies dropped and differing readings averaged."""
    return quality.site_series(tables.read_table(spark, tables_dir, "pv_readings"))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training readings that arrived more than an hour behind newer ones."""
    return quality.late_rows(tables.read_table(spark, tables_dir, "pv_readings"))


def site_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: rows, distinct times, time range, labelled and located rows."""
    return quality.site_coverage(tables.read_table(spark, tables_dir, "pv_readings"))


def readings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, NaNs, sentinels, range and distinct values of every training column."""
    return quality.column_profile(tables.read_stored(spark, tables_dir, "pv_readings"))


def compare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns shared, missed or added between training and forecast readings."""
    return quality.compare_columns(
        tables.read_stored(spark, tables_dir, "pv_readings"), tables.read_stored(spark, tables_dir, "pv_test_readings")
    )


def subset_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` training readings in ingestion (``row_id``) order, for trial runs."""
    return tables.read_table(spark, tables_dir, "pv_readings").orderBy(ROW_ID).limit(n)


# ---- split ---------------------------------------------------------------------------------

def split_sites(spark: SparkSession, tables_dir: str, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Every training reading with its side of the whole-site split.

    Both sides are written with all input columns, with rows and sites per side beside them.
    """
    from irradiant.session import run_folder

    readings = tables.read_table(spark, tables_dir, "pv_readings")
    folder = run_folder(spark, "split")
    split.split_readings(readings, ratio, seed).write.mode("overwrite").partitionBy("split").parquet(f"{folder}/readings")
    written = spark.read.parquet(f"{folder}/readings")
    split.split_summary(written).write.mode("overwrite").parquet(f"{folder}/summary")
    return written.select(ROW_ID, SITE, "split")


def split_summary(spark: SparkSession, tables_dir: str, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows and sites on each side of the whole-site split."""
    readings = tables.read_table(spark, tables_dir, "pv_readings").select(ROW_ID, SITE)
    return split.split_summary(split.split_readings(readings, ratio, seed))


# ---- labels, features, statistics ----------------------------------------------------------

def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled readings with the raw label and the label floored at 0."""
    return prepare.training_labels(tables.readings(spark, tables_dir)).select(ROW_ID, SITE, "nins_raw", "label")


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model feature columns of the training readings (with the region appended)."""
    schema = tables.read_stored(spark, tables_dir, "pv_readings").withColumn(CLUSTER, F.lit(None).cast("int")).schema
    rows = prepare.select_features(schema)
    return spark.createDataFrame(rows, "feature string, position int, is_categorical boolean")


def align_to_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast readings reshaped to the training feature list."""
    train_schema = tables.read_table(spark, tables_dir, "pv_readings").withColumn(CLUSTER, F.lit(None).cast("int")).schema
    types = {f.name: f.dataType for f in train_schema.fields}
    features = [(name, types[name]) for name, _, _ in prepare.select_features(train_schema)]
    forecast = tables.forecast_readings(spark, tables_dir)
    cents = collect_centroids(tables.centroids(spark, tables_dir))
    clustered = sites.with_site_cluster(forecast, sites.site_clusters(forecast, cents))
    return prepare.align_to_features(clustered, features)


def impute_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact training medians of the numeric columns shared with the forecast readings."""
    train = tables.readings(spark, tables_dir)
    cols = prepare.shared_numeric_columns(train, tables.read_table(spark, tables_dir, "pv_test_readings"))
    return prepare.exact_medians(train, cols)


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate training medians of the shared numeric columns, for very large tables."""
    train = tables.readings(spark, tables_dir)
    cols = prepare.shared_numeric_columns(train, tables.read_table(spark, tables_dir, "pv_test_readings"))
    return prepare.approx_medians(train, cols)


def impute_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training modes of the site and region columns."""
    readings = tables.readings(spark, tables_dir)
    cents = collect_centroids(tables.centroids(spark, tables_dir))
    clustered = sites.with_site_cluster(readings.select(ROW_ID, SITE, *COORDS), sites.site_clusters(readings, cents))
    return prepare.modes(clustered, [SITE, CLUSTER])


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast readings' sites coded by their rank among training sites, -1 when unseen."""
    train = tables.read_table(spark, tables_dir, "pv_readings")
    dictionary = prepare.category_dictionary(train, SITE)
    forecast = tables.read_table(spark, tables_dir, "pv_test_readings").select(ROW_ID, SITE)
    return prepare.encode_categories(forecast, SITE, dictionary, "pv_code").select(ROW_ID, SITE, "pv_code")


# ---- approximate summaries -------------------------------------------------------------------

def approx_distinct_sites_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated reporting sites and exact rows per hour (HyperLogLog++, 1% target error)."""
    readings = tables.read_table(spark, tables_dir, "pv_readings").select(SITE, hour_bucket().alias(HOUR))
    return readings.groupBy(HOUR).agg(
        F.approx_count_distinct(SITE, 0.01).alias("n_sites"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_irradiance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate irradiance deciles 0.1, 0.5 and 0.9 per given region."""
    readings = tables.readings(spark, tables_dir)
    cents = collect_centroids(tables.centroids(spark, tables_dir))
    clustered = sites.with_site_cluster(readings.select(SITE, LABEL), sites.site_clusters(readings, cents))
    valued = clustered.where(F.col(CLUSTER).isNotNull() & present(LABEL))
    q = F.percentile_approx(LABEL, [0.1, 0.5, 0.9], 10_000)
    return valued.groupBy(CLUSTER).agg(q.alias("_q"), F.count(F.lit(1)).alias("n_values")).select(
        CLUSTER, F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"), "n_values"
    )


# ---- time, sun and weather -----------------------------------------------------------------

def localize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading times as UTC instants and hour buckets, read as Seoul wall-clock time."""
    readings = tables.read_table(spark, tables_dir, "pv_readings").select(ROW_ID, TIME)
    return timefn.localize_time(readings).select(ROW_ID, TIME, "time_utc", "hour", "hour_utc")


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and cyclic time features of each training reading."""
    readings = tables.read_table(spark, tables_dir, "pv_readings").select(ROW_ID, TIME)
    return timefn.time_features(readings).select(ROW_ID, *timefn.TIME_FEATURES)


def solar_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sun altitude and azimuth of each training reading at the project location."""
    readings = tables.read_table(spark, tables_dir, "pv_readings").select(ROW_ID, TIME)
    return solar.solar_features(readings).select(ROW_ID, *solar.SOLAR_FEATURES)


def weather_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived weather features of each training reading."""
    readings = tables.readings(spark, tables_dir).select(ROW_ID, *WEATHER_COLUMNS)
    return weather.weather_features(readings).select(ROW_ID, *weather.WEATHER_FEATURES)


# ---- DuckDB SQL stating each result over the raw tables, used by the tests --------------------------

TRAINING_LABELS_SQL = """
SELECT row_id, pv_id, nins AS nins_raw, CASE WHEN nins > 0 THEN nins ELSE 0.0 END AS label
FROM pv_readings WHERE nins IS NOT NULL AND NOT isnan(nins)
"""

SITE_COVERAGE_SQL = """
SELECT pv_id, count(*) AS n_rows, count(DISTINCT time) AS n_times, min(time) AS first_time,
       max(time) AS last_time,
       count(CASE WHEN nins IS NOT NULL AND NOT isnan(nins) THEN 1 END) AS n_labelled,
       count(CASE WHEN coord1 IS NOT NULL AND NOT isnan(coord1) AND coord2 IS NOT NULL
                       AND NOT isnan(coord2) THEN 1 END) AS n_located
FROM pv_readings GROUP BY pv_id
"""

SUBSET_ROWS_SQL = "SELECT * FROM pv_readings ORDER BY row_id LIMIT 100"

LOCALIZE_TIME_SQL = """
SELECT row_id, time, time - INTERVAL 9 HOUR AS time_utc, date_trunc('hour', time) AS hour,
       date_trunc('hour', time - INTERVAL 9 HOUR) AS hour_utc
FROM pv_readings
"""

DUPLICATE_READINGS_SQL = """
SELECT min(row_id) AS first_row_id, pv_id, time, count(*) AS n_copies
FROM pv_readings
GROUP BY time, pv_id, type, energy, nins, coord1, coord2, uv_idx, humidity, temp_max, temp_min, temp_a, temp_b, pressure, ground_press, real_feel_temp, real_feel_temp_shade,
         wind_spd_a, wind_spd_b, wind_gust_spd, cloud_a, cloud_b, dew_point, rel_hum, precip_1h
HAVING count(*) >= 2
"""

_WEATHER = (
    "uv_idx", "humidity", "temp_max", "temp_min", "temp_a", "temp_b", "pressure", "ground_press",
    "real_feel_temp", "real_feel_temp_shade", "wind_spd_a", "wind_spd_b", "wind_gust_spd", "cloud_a",
    "cloud_b", "dew_point", "rel_hum", "precip_1h",
)
_SHARED_NUMERIC = ("coord1", "coord2") + _WEATHER


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


TIME_FEATURES_SQL = """
SELECT row_id,
       CAST(hour(time) * 60 + minute(time) AS SMALLINT) AS minute_of_day,
       sin(2 * pi() * (hour(time) * 60 + minute(time)) / 1440) AS hour_sin,
       cos(2 * pi() * (hour(time) * 60 + minute(time)) / 1440) AS hour_cos,
       CAST(dayofyear(time) AS INTEGER) AS day_of_year,
       sin(2 * pi() * dayofyear(time) / 365.25) AS day_sin,
       cos(2 * pi() * dayofyear(time) / 365.25) AS day_cos,
       CAST(weekofyear(time) AS INTEGER) AS week_of_year,
       CAST(CASE WHEN isodow(time) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
       CAST(month(time) AS TINYINT) AS month,
       CAST((month(time) % 12 + 3) // 3 AS TINYINT) AS season
FROM pv_readings
"""

WEATHER_INTERACTIONS_SQL = f"""
WITH r AS (SELECT row_id, {", ".join(f"{_clean(c)} AS {c}" for c in _WEATHER)} FROM pv_readings)
SELECT row_id,
       temp_max - temp_min AS temp_range,
       temp_a - temp_b AS temp_diff_surface,
       pressure - ground_press AS pressure_gap,
       real_feel_temp - real_feel_temp_shade AS feels_gap,
       temp_a - dew_point AS dewpoint_spread,
       sqrt(coalesce(wind_spd_a, 0) * coalesce(wind_spd_a, 0) + coalesce(wind_spd_b, 0) * coalesce(wind_spd_b, 0))
         AS wind_resultant,
       wind_gust_spd / (sqrt(coalesce(wind_spd_a, 0) * coalesce(wind_spd_a, 0)
         + coalesce(wind_spd_b, 0) * coalesce(wind_spd_b, 0)) + 0.001) AS gust_ratio,
       coalesce((cloud_a + cloud_b) / 2, cloud_a, cloud_b) AS cloud_cover_mean,
       CASE WHEN rel_hum = 0 THEN NULL ELSE humidity / rel_hum END AS humidity_ratio,
       CAST(CASE WHEN coalesce(precip_1h, 0) > 0 THEN 1 ELSE 0 END AS TINYINT) AS is_rainy
FROM r
"""

IMPUTE_MEDIANS_SQL = f"""
WITH names AS (SELECT unnest([{", ".join(repr(c) for c in _SHARED_NUMERIC)}]) AS column_name),
v AS (UNPIVOT (SELECT {", ".join(_SHARED_NUMERIC)} FROM pv_readings)
      ON {", ".join(_SHARED_NUMERIC)} INTO NAME column_name VALUE value),
m AS (SELECT column_name, median(value) AS median, count(*) AS n_values FROM v
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY column_name)
SELECT names.column_name, coalesce(m.median, 0.0) AS median, coalesce(m.n_values, 0) AS n_values
FROM names LEFT JOIN m USING (column_name)
"""

ENCODE_CATEGORIES_SQL = """
WITH d AS (SELECT pv_id, CAST(row_number() OVER (ORDER BY pv_id) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT pv_id FROM pv_readings))
SELECT t.row_id, t.pv_id, coalesce(d.code, -1) AS pv_code FROM pv_test_readings t LEFT JOIN d USING (pv_id)
"""

IMPUTE_MODES_SQL = """
WITH loc AS (
  SELECT pv_id, coord1, coord2 FROM (
    SELECT pv_id, coord1, coord2, row_number() OVER (PARTITION BY pv_id ORDER BY row_id) AS rn FROM pv_readings
    WHERE coord1 IS NOT NULL AND NOT isnan(coord1) AND coord2 IS NOT NULL AND NOT isnan(coord2))
  WHERE rn = 1),
sc AS (
  SELECT pv_id, cluster FROM (
    SELECT l.pv_id, c.cluster_id AS cluster, row_number() OVER (PARTITION BY l.pv_id ORDER BY
      sqrt((l.coord1 - c.coord1) * (l.coord1 - c.coord1) + (l.coord2 - c.coord2) * (l.coord2 - c.coord2)),
      c.cluster_id) AS rn
    FROM loc l CROSS JOIN pv_centroids c)
  WHERE rn = 1),
r AS (SELECT r.pv_id, sc.cluster FROM pv_readings r LEFT JOIN sc USING (pv_id)),
site AS (SELECT 'pv_id' AS column_name, pv_id AS mode, count(*) AS n_rows FROM r GROUP BY pv_id
         ORDER BY n_rows DESC, pv_id LIMIT 1),
reg AS (SELECT 'cluster' AS column_name, CAST(cluster AS VARCHAR) AS mode, count(*) AS n_rows FROM r
        WHERE cluster IS NOT NULL GROUP BY cluster ORDER BY n_rows DESC, cluster LIMIT 1)
SELECT * FROM site UNION ALL SELECT * FROM reg
"""
