"""Arrival order, stored columns, site series, type errors, session zones and the forest, on hand-built and small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from irradiant.functions import time as timefn
from irradiant.operators import quality
from irradiant.plans import readings, regions
from irradiant.sources import tables
from tests.helpers import make_readings


def test_rising_times_are_never_late(spark, monkeypatch):
    monkeypatch.setattr(quality, "ARRIVAL_SPAN", 1000)
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    rows = spark.range(0, 50_000, 1, 7).select(
        F.col("id").alias("row_id"), F.lit("a").alias("pv_id"), (start + F.make_dt_interval(mins=F.col("id").cast("int") * 5)).alias("time")
    )
    assert quality.late_rows(rows).count() == 0


def test_late_rows_match_brute_force(spark, odd):
    df = tables.read_table(spark, odd, "pv_readings")
    newest, expected = None, {}
    for row in df.select("row_id", "time").orderBy("row_id").collect():
        if newest and newest - row.time > dt.timedelta(hours=1):
            expected[row.row_id] = int((newest - row.time).total_seconds())
        newest = max(newest or row.time, row.time)
    assert {r.row_id: r.lateness_seconds for r in quality.late_rows(df).collect()} == expected


@pytest.fixture(scope="module")
def altered(spark, sf0001, tmp_path_factory) -> str:
    """Readings without ``coord2`` and ``uv_idx`` and with one more column."""
    folder = str(tmp_path_factory.mktemp("altered"))
    df = spark.read.parquet(tables.table_path(sf0001, "pv_readings")).drop("coord2", "uv_idx").withColumn("extra", F.lit(1.5))
    df.write.parquet(tables.table_path(folder, "pv_readings"))
    spark.read.parquet(tables.table_path(sf0001, "pv_test_readings")).write.parquet(tables.table_path(folder, "pv_test_readings"))
    return folder


def test_reports_follow_the_stored_columns(spark, altered):
    features = {r.feature for r in readings.select_features(spark, altered).collect()}
    assert "extra" in features and not features & {"coord2", "uv_idx"}
    compared = {r.column_name: (r.in_train, r.in_test) for r in readings.compare_features(spark, altered).collect()}
    assert compared["extra"] == (True, False) and compared["uv_idx"] == (False, True)
    profiled = {r.column_name for r in readings.readings_profile(spark, altered).collect()}
    assert "extra" in profiled and "uv_idx" not in profiled
    with pytest.raises(ValueError, match="coord2"):
        regions.site_locations(spark, altered)


def test_site_series_drops_copies_and_averages(spark):
    at = dt.datetime(2024, 1, 1)
    rows = make_readings(spark, [
        {"pv_id": "a", "time": at, "humidity": 10.0}, {"pv_id": "a", "time": at, "humidity": 10.0},
        {"pv_id": "a", "time": at, "humidity": 40.0, "pressure": -9999.0},
    ])
    row = quality.site_series(rows).collect()
    assert [(r.n_readings, r.humidity, r.pressure) for r in row] == [(2, 25.0, None)]


def test_seconds_do_not_depend_on_the_session_zone(spark):
    df = spark.sql("select timestamp_ntz'2024-03-10 02:30:01.5' as t")
    expected = (dt.datetime(2024, 3, 10, 2, 30, 1, 500_000) - dt.datetime(1970, 1, 1)).total_seconds()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(timefn.epoch_seconds("t")).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
