"""Streams fed file by file, stopped and restarted, end equal to their batch counterparts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from irradiant.operators import predictions as pred_ops
from irradiant.operators import quality
from irradiant.sources import tables
from irradiant.streaming import jobs
from irradiant.streaming.tables import read_batches, read_latest


def _chunks(src: str, name: str, folder: str, parts: int, order: str) -> list[str]:
    """Write table ``name`` as ``parts`` files in ``order`` (arrival order)."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(order)
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, name, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(odd):
    """A source folder that receives the odd readings in two rounds of files."""
    work = tempfile.mkdtemp(prefix="irradiant-stream-")
    staging = os.path.join(work, "staging")
    _chunks(odd, "pv_readings", staging, 6, "row_id")
    _chunks(odd, "pv_model_preds", staging, 6, "scored_at")
    source = os.path.join(work, "source")
    for name in ("pv_readings", "pv_model_preds"):
        os.makedirs(os.path.join(source, name))

    def release(name: str, upto: int) -> None:
        files = sorted(os.listdir(os.path.join(staging, name)))
        for f in files[:upto]:
            dst = os.path.join(source, name, f)
            if not os.path.exists(dst):
                os.link(os.path.join(staging, name, f), dst)

    return work, source, release


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_survives_restart(spark, odd, staged):
    work, source, release = staged
    release("pv_readings", 2)
    jobs.ingest_stream(spark, source, f"{work}/out", f"{work}/cp", files_per_batch=1)
    release("pv_readings", 6)
    jobs.ingest_stream(spark, source, f"{work}/out", f"{work}/cp", files_per_batch=1)
    got = spark.read.parquet(f"{work}/out")
    expected = jobs.normalize_readings(tables.read_table(spark, odd, "pv_readings"))
    assert got.count() == expected.count() == got.select("row_id").distinct().count()
    assert _sorted(got.select(*expected.columns)) == _sorted(expected)


def test_dedup_across_batches_and_restart(spark, odd, staged):
    work, source, release = staged
    release("pv_readings", 3)
    jobs.dedup_stream(spark, source, f"{work}/dedup", f"{work}/cp", files_per_batch=1)
    release("pv_readings", 6)
    jobs.dedup_stream(spark, source, f"{work}/dedup", f"{work}/cp", files_per_batch=1)
    got = read_batches(spark, f"{work}/dedup").drop("batch")
    expected = quality.drop_copies(tables.read_table(spark, odd, "pv_readings"))
    assert sorted(r[0] for r in got.select("row_id").collect()) == sorted(r[0] for r in expected.select("row_id").collect())


def test_merge_predictions_out_of_order(spark, odd, staged):
    work, source, release = staged
    release("pv_model_preds", 4)
    jobs.merge_predictions_stream(spark, source, f"{work}/cur", f"{work}/cp", files_per_batch=2)
    release("pv_model_preds", 6)
    jobs.merge_predictions_stream(spark, source, f"{work}/cur", f"{work}/cp", files_per_batch=2)
    got = read_latest(spark, f"{work}/cur")
    expected = pred_ops.latest_predictions(tables.model_predictions(spark, odd))
    assert _sorted(got.select(*expected.columns)) == _sorted(expected)


def test_latest_site_reading(spark, odd, staged):
    work, source, release = staged
    release("pv_readings", 6)
    jobs.latest_site_stream(spark, source, f"{work}/latest", f"{work}/cp", files_per_batch=2)
    got = {r["pv_id"]: r["row_id"] for r in read_latest(spark, f"{work}/latest").collect()}
    raw = pq.read_table(os.path.join(odd, "pv_readings.parquet")).to_pandas()
    exp = raw.sort_values(["time", "row_id"]).groupby("pv_id").tail(1).set_index("pv_id")["row_id"].to_dict()
    assert got == exp
