"""How far forecasts can be trusted: changed inputs, ranges around forecasts, and skill over plain interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irradiant.columns import COORDS, LABEL, ROW_ID, SITE, TIME, WEATHER_COLUMNS
from irradiant.functions.missing import floor_at_zero
from irradiant.functions.spatial import collect_centroids
from irradiant.functions.time import hour_bucket
from irradiant.operators import blend, predictions, quality, regional, sites
from irradiant.operators.joins import materialize
from irradiant.plans.predictions import BLEND_FIXED_WEIGHTS_SQL, CURRENT_PREDICTIONS_CTE
from irradiant.plans.regions import SITE_CLUSTERS_CTE
from irradiant.sources import tables


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coordinate and weather column, how differently forecast and training readings are spread."""
    train, test = tables.read_table(spark, tables_dir, "pv_readings"), tables.read_table(spark, tables_dir, "pv_test_readings")
    return quality.distribution_drift(train, test, [*COORDS, *WEATHER_COLUMNS])


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast reading's blend with a range meant to hold the true irradiance nine times in ten."""
    current = materialize(predictions.current_floored(tables.model_predictions(spark, tables_dir)))
    blended = [blend.blend_fixed(current, split=split).select(ROW_ID, LABEL) for split in ("val", "test")]
    readings, forecast = tables.readings(spark, tables_dir), tables.forecast_readings(spark, tables_dir)
    errors = readings.join(blended[0].select(ROW_ID), ROW_ID, "left_semi")
    return predictions.prediction_ranges(blended[0].unionByName(blended[1]), errors, forecast)


def model_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's error on held-out sites against that of interpolating what other sites measured in the same hour."""
    readings, stored = tables.readings(spark, tables_dir), tables.model_predictions(spark, tables_dir)
    cents = collect_centroids(tables.centroids(spark, tables_dir))
    scored = stored.where("split = 'val'").select(ROW_ID).distinct()
    held_out = materialize(readings.select(ROW_ID, SITE).join(scored, ROW_ID, "left_semi").select(SITE).distinct())
    clustered = sites.with_site_cluster(readings, sites.site_clusters(readings, cents)).join(held_out, SITE, "left_anti")
    means = regional.cluster_means_wide(clustered.withColumn("hour", hour_bucket()), [c[0] for c in cents], [LABEL])
    judged = predictions.validation_scored(predictions.current_floored(stored), readings, (TIME, *COORDS))
    judged = regional.interpolate(judged, means, cents, LABEL, "interpolated")
    judged = judged.withColumn("interpolated", floor_at_zero("interpolated")).where("interpolated IS NOT NULL")
    error = lambda c: F.avg(F.abs(F.col("label") - F.col(c)))
    errors = judged.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"), error("p").alias("mae"), error("interpolated").alias("interpolation_mae"))
    return errors.withColumn("skill", 1 - F.try_divide("mae", "interpolation_mae"))


# ---- DuckDB SQL stating each result over the raw tables, used by the tests --------------------------

FEATURE_DRIFT_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name,
       (SELECT avg(({c} IS NULL OR isnan({c}))::INT) FROM pv_readings) AS train_missing,
       (SELECT avg(({c} IS NULL OR isnan({c}))::INT) FROM pv_test_readings) AS test_missing,
       (SELECT max(abs(a - b)) FROM (
          SELECT sum(x) OVER w / nullif(sum(x) OVER (), 0) AS a, sum(y) OVER w / nullif(sum(y) OVER (), 0) AS b FROM (
            SELECT v, sum(x) AS x, sum(y) AS y FROM (
              SELECT {c} AS v, 1 AS x, 0 AS y FROM pv_readings UNION ALL SELECT {c}, 0, 1 FROM pv_test_readings)
            WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY v)
          WINDOW w AS (ORDER BY v))) AS drift
"""
    for c in (*COORDS, *WEATHER_COLUMNS)
)

FORECAST_INTERVALS_SQL = f"""
WITH test AS ({BLEND_FIXED_WEIGHTS_SQL}), val AS ({BLEND_FIXED_WEIGHTS_SQL.replace("'test'", "'val'")}),
errors AS (
  SELECT hour(r.time) AS h, abs(r.nins - v.nins) AS e FROM pv_readings r JOIN val v USING (row_id)
  WHERE r.nins IS NOT NULL AND NOT isnan(r.nins) AND v.nins IS NOT NULL),
widths AS (
  SELECT h, e AS width FROM (SELECT h, e, row_number() OVER (PARTITION BY h ORDER BY e) AS k, count(*) OVER (PARTITION BY h) AS n FROM errors)
  WHERE k = (9 * n + 9) // 10)
SELECT t.row_id, b.nins, CASE WHEN b.nins < width THEN 0 ELSE b.nins - width END AS lower, b.nins + width AS upper
FROM pv_test_readings t LEFT JOIN test b USING (row_id) LEFT JOIN widths ON h = hour(t.time)
"""

MODEL_SKILL_SQL = f"""
WITH {CURRENT_PREDICTIONS_CTE}, {SITE_CLUSTERS_CTE},
held AS (SELECT DISTINCT pv_id FROM pv_readings WHERE row_id IN (SELECT row_id FROM pv_model_preds WHERE split = 'val')),
m AS (SELECT date_trunc('hour', time) AS hour, cluster, avg(nins) AS m FROM pv_readings JOIN sc USING (pv_id)
      WHERE pv_id NOT IN (SELECT pv_id FROM held) AND NOT isnan(nins) GROUP BY ALL),
i AS (SELECT row_id, greatest(sum(w * m) / sum(w), 0) AS i FROM (
        SELECT r.row_id, m.m, 1 / (1 + sqrt((r.coord1 - c.coord1) ** 2 + (r.coord2 - c.coord2) ** 2)) ** 2 AS w
        FROM pv_readings r JOIN m ON m.hour = date_trunc('hour', r.time) JOIN pv_centroids c ON c.cluster_id = m.cluster
        WHERE NOT isnan(r.coord1) AND NOT isnan(r.coord2)) GROUP BY row_id)
SELECT model, count(*) AS n_rows, avg(abs(nins - p)) AS mae, avg(abs(nins - i)) AS interpolation_mae,
       1 - avg(abs(nins - p)) / nullif(avg(abs(nins - i)), 0) AS skill
FROM cur JOIN pv_readings USING (row_id) JOIN i USING (row_id)
WHERE split = 'val' AND p IS NOT NULL AND nins IS NOT NULL AND NOT isnan(nins) GROUP BY model
"""
