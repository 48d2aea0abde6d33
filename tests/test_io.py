"""Sources and sinks: declared schemas, CSV round trips, keyed tables, prediction tables, the feature cache."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from irradiant.columns import READINGS_SCHEMA
from irradiant.plans import readings
from irradiant.sources import ingest, tables
from irradiant.sources.deliveries import load_delivery, write_delivery


def test_ingest_keeps_rows_and_normalises(spark, odd):
    out = tempfile.mkdtemp(prefix="irradiant-io-") + "/readings"
    got = ingest.ingest(spark, tables.table_path(odd, "pv_readings"), out, READINGS_SCHEMA)
    raw = tables.read_table(spark, odd, "pv_readings")
    assert got.count() == raw.count() == got.select("row_id").distinct().count()
    assert got.where(F.isnan("humidity")).count() == 0
    row = got.where(F.col("row_id") == 0).first()
    assert (row["time"] - row["time_utc"]).total_seconds() == 9 * 3600
    assert set(r[0] for r in got.select("type").distinct().collect()) == set(r[0] for r in raw.select("type").distinct().collect())


def test_ingest_fails_without_coordinates(spark, odd):
    folder = tempfile.mkdtemp(prefix="irradiant-io-")
    tables.read_table(spark, odd, "pv_readings").drop("coord2").write.parquet(f"{folder}/in")
    with pytest.raises(ValueError):
        ingest.ingest(spark, f"{folder}/in", f"{folder}/out", READINGS_SCHEMA)
    assert not os.path.exists(f"{folder}/out")


def test_feature_list_and_alignment(spark, sf001):
    feats = readings.select_features(spark, sf001).orderBy("position").collect()
    names = [r["feature"] for r in feats]
    assert names[:2] == ["coord1", "coord2"] and names[-1] == "cluster" and len(names) == 21
    assert [r["feature"] for r in feats if r["is_categorical"]] == ["cluster"]
    aligned = readings.align_to_model(spark, sf001)
    assert aligned.columns == ["row_id"] + names
    assert aligned.count() == tables.read_table(spark, sf001, "pv_test_readings").count()


def test_delivery_keeps_every_character(spark, tmp_path):
    texts = ["", None, " a ", 'say "x", y', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf", '"', "#x", "é,ü"]
    values = [0.1 + 0.2, None, float("nan"), 1e-300, -0.0, float("inf"), 5e-324, 1.7976931348623157e308, 3.0, 1 / 3, 7.0]
    rows = list(zip(range(len(texts)), texts, values, strict=True))
    table = spark.createDataFrame(rows, "id long, name string, value double").repartition(2)
    got = load_delivery(spark, write_delivery(table, f"{tmp_path}/csv"), table.schema, f"{tmp_path}/out")
    expected = [(i, t, None if v != v else v) for i, t, v in rows if v is not None] + [(1, None, None)]
    assert sorted(map(tuple, got.loaded.collect())) == sorted(expected)
    assert tuple(got.report.first()) == (len(rows), 0)


def test_malformed_records_are_set_aside_as_delivered(spark, tmp_path):
    # made up, with faults on purpose
    bad = ["2,b", "3,c,1.0,4", "4,d,many", "x,e,1.0", '5,"two\nlines",wrong']
    (tmp_path / "in.csv").write_text("\n".join(["id,name,value", "1,a,1.5", *bad, '6,"f\ng",', ""]))
    got = load_delivery(spark, f"{tmp_path}/in.csv", spark.createDataFrame([], "id long, name string, value double").schema, f"{tmp_path}/out")
    assert sorted(map(tuple, got.loaded.collect())) == [(1, "a", 1.5), (6, "f\ng", None)]
    assert sorted(r.record.rstrip("\n") for r in got.set_aside.collect()) == sorted(bad)
    assert tuple(got.report.first()) == (2, 5)
