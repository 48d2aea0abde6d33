"""Scalar expressions: time, sun position, weather and closeness."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from irradiant.functions import time as timefn
from irradiant.functions.missing import floor_at_zero, inverse_log1p, nan_to_null
from irradiant.functions.spatial import centroid_ratios, nearest_centroid

from .helpers import make_readings


def test_localize_time_and_hour_ignore_session_zone(spark):
    df = make_readings(spark, [{"time": dt.datetime(2024, 1, 1, 0, 0)}, {"time": dt.datetime(2024, 3, 10, 2, 45, 30)}])
    rows = timefn.localize_time(df).orderBy("row_id").collect()
    assert rows[0]["time_utc"] == dt.datetime(2023, 12, 31, 15, 0)
    assert rows[1]["hour"] == dt.datetime(2024, 3, 10, 2, 0)
    assert rows[1]["hour_utc"] == dt.datetime(2024, 3, 9, 17, 0)


def test_calendar_edges(spark):
    times = [dt.datetime(2024, 12, 30, 13, 30), dt.datetime(2024, 12, 31, 0, 0), dt.datetime(2024, 1, 6, 23, 59)]
    df = make_readings(spark, [{"time": x} for x in times])
    r = timefn.time_features(df).orderBy("row_id").collect()
    assert r[0]["week_of_year"] == 1 and r[0]["season"] == 1 and r[0]["minute_of_day"] == 810
    assert r[1]["day_of_year"] == 366
    assert r[2]["is_weekend"] == 1 and r[0]["is_weekend"] == 0
    assert math.isclose(r[0]["hour_sin"], math.sin(2 * math.pi * 810 / 1440))
    assert math.isclose(r[1]["day_cos"], math.cos(2 * math.pi * 366 / 365.25))


def test_seasons(spark):
    df = make_readings(spark, [{"time": dt.datetime(2024, m, 15)} for m in range(1, 13)])
    seasons = [r["season"] for r in timefn.calendar_features(df).orderBy("row_id").collect()]
    assert seasons == [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1]


def test_floor_and_log(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,), (3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(floor_at_zero("x")).collect()] == [0.0, 0.0, 3.0, None]
    back = df.select(inverse_log1p(F.log1p(F.col("x")))).collect()
    assert back[2][0] == 3.0 or math.isclose(back[2][0], 3.0)


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (2.0, None)], "a double, b double")
    assert nan_to_null(df).collect() == [(None, 1.0), (2.0, None)]


def test_closeness_and_nearest(spark):
    df = spark.createDataFrame([(3.0, 4.0), (None, 1.0), (0.5, 0.0)], "coord1 double, coord2 double")
    cents = [(0, 0.0, 0.0), (1, 1.0, 0.0)]
    r = centroid_ratios(df, cents).collect()
    assert math.isclose(r[0]["cluster_0_ratio"], 1 / 36) and r[1]["cluster_0_ratio"] is None
    best = df.select(nearest_centroid(F.col("coord1"), F.col("coord2"), cents).alias("b")).collect()
    assert best[2]["b"]["cluster"] == 0  # equal distance: the lower id wins
    assert best[1]["b"] is None
