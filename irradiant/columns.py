"""Column names and schemas of the readings tables."""

from __future__ import annotations

from pyspark.sql import types as T

ROW_ID = "row_id"
TIME = "time"
SITE = "pv_id"
KIND = "type"
ENERGY = "energy"
LABEL = "nins"
COORDS = ("coord1", "coord2")
CLUSTER = "cluster"
HOUR = "hour"

# The 18 weather measures, in table order.
WEATHER_COLUMNS = (
    "uv_idx", "humidity", "temp_max", "temp_min", "temp_a", "temp_b",
    "pressure", "ground_press", "real_feel_temp", "real_feel_temp_shade",
    "wind_spd_a", "wind_spd_b", "wind_gust_spd", "cloud_a", "cloud_b",
    "dew_point", "rel_hum", "precip_1h",
)

# Measures averaged per region and hour.
REGION_MEASURES = ("uv_idx", "nins", "humidity")

# Columns never used as model features.
NON_FEATURES = (TIME, KIND, ENERGY, LABEL, SITE, HOUR, ROW_ID)

LOCAL_TZ = "Asia/Seoul"

PRESSURE_SENTINEL = -9999.0


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField(ROW_ID, T.LongType(), False),
        T.StructField(TIME, T.TimestampNTZType(), False),
        T.StructField(SITE, T.StringType(), False),
        T.StructField(KIND, T.StringType(), False),
    ]
    + _fields(COORDS, T.DoubleType())
    + _fields(WEATHER_COLUMNS, T.DoubleType())
)

READINGS_SCHEMA = T.StructType(
    FORECAST_SCHEMA.fields[:4]
    + _fields((ENERGY, LABEL), T.DoubleType())
    + FORECAST_SCHEMA.fields[4:]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField(ROW_ID, T.LongType(), False),
        T.StructField(TIME, T.TimestampNTZType(), False),
        T.StructField(SITE, T.StringType(), False),
        T.StructField(LABEL, T.DoubleType(), False),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField(ROW_ID, T.LongType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("pred", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), False),
    ]
)

CENTROIDS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("coord1", T.DoubleType(), False),
        T.StructField("coord2", T.DoubleType(), False),
        T.StructField("fitted_at", T.TimestampNTZType(), False),
    ]
)

TABLE_SCHEMAS = {
    "pv_readings": READINGS_SCHEMA,
    "pv_test_readings": FORECAST_SCHEMA,
    "pv_submission": SUBMISSION_SCHEMA,
    "pv_model_preds": PREDICTIONS_SCHEMA,
    "pv_centroids": CENTROIDS_SCHEMA,
}
