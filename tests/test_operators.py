"""Operators on small hand-built tables and on the odd test tables, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from irradiant.operators import blend, quality, sites
from irradiant.operators import predictions as pred_ops
from irradiant.sources import tables

from .helpers import make_readings

# ``_`` is missing and ``/`` separates sites: _ 1 _ 3 / _ _ / 5 _
SITES_CASE = [("A", None), ("A", 1.0), ("A", None), ("A", 3.0), ("B", None), ("B", None), ("C", 5.0), ("C", None)]


def _case(spark, cluster=0):
    rows = [
        {"pv_id": s, "uv_idx": v, "time": dt.datetime(2024, 1, 1, i % 4), "cluster": cluster}
        for i, (s, v) in enumerate(SITES_CASE)
    ]
    df = make_readings(spark, [{k: v for k, v in r.items() if k != "cluster"} for r in rows])
    return df.withColumn("cluster", F.lit(cluster)).withColumn("hour", F.col("time"))


def _values(df, col="uv_idx"):
    return [r[col] for r in df.orderBy("row_id").collect()]


def test_site_locations_take_earliest_located_row(spark):
    df = make_readings(spark, [
        {"pv_id": "S", "coord1": None, "coord2": 1.0}, {"pv_id": "S", "coord1": 2.0, "coord2": 3.0},
        {"pv_id": "S", "coord1": 4.0, "coord2": 5.0}, {"pv_id": "T", "coord1": None, "coord2": 9.0},
    ])
    rows = sites.site_locations(df).collect()
    assert [(r["pv_id"], r["row_id"], r["coord1"], r["coord2"]) for r in rows] == [("S", 1, 2.0, 3.0)]


def test_site_locations_require_coordinates(spark):
    df = make_readings(spark, [{"pv_id": "S"}]).drop("coord2")
    with pytest.raises(ValueError):
        sites.site_locations(df)


def test_late_rows_against_brute_force(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "pv_readings.parquet")).sort_values("row_id")
    prev_max = raw["time"].cummax().shift(1)
    lateness = (prev_max - raw["time"]).dt.total_seconds()
    exp = raw.loc[lateness > 3600, "row_id"].tolist()
    got = quality.late_rows(tables.read_table(spark, odd, "pv_readings").repartition(5)).toPandas()
    assert sorted(got["row_id"].tolist()) == sorted(exp)
    merged = got.set_index("row_id")["lateness_seconds"]
    assert (merged.sort_index().values == lateness[lateness > 3600].astype(int).values[np.argsort(raw.loc[lateness > 3600, "row_id"].values)]).all()


def test_drop_copies_against_brute_force(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "pv_readings.parquet"))
    content = [c for c in raw.columns if c != "row_id"]
    key = raw[content].astype(str).agg("|".join, axis=1)  # NaN and None both print as nan/None
    exp = raw.assign(_k=key).sort_values("row_id").drop_duplicates("_k")["row_id"]
    got = quality.drop_copies(tables.read_table(spark, odd, "pv_readings")).toPandas()
    assert sorted(got["row_id"]) == sorted(exp)
    # values are the kept row's own, -0.0 included
    kept = raw.set_index("row_id").loc[got["row_id"]]
    assert np.array_equal(np.signbit(kept["temp_min"].fillna(1).values), np.signbit(got["temp_min"].fillna(1).values))
    again = quality.drop_copies(quality.drop_copies(tables.read_table(spark, odd, "pv_readings")))
    assert again.count() == len(got)


def test_latest_predictions_are_idempotent(spark, odd):
    preds = tables.model_predictions(spark, odd)
    once = pred_ops.latest_predictions(preds)
    twice = pred_ops.latest_predictions(once.unionByName(preds))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_grids():
    assert len(blend.simplex_grid()) == 66
    cube = blend.cube_grid()
    assert len(cube) == 1033 and len(set(cube)) == 1033
    assert (1, 1, 1) in cube and (2, 2, 2) not in cube


def test_grid_mae_against_numpy(spark):
    rng = np.random.default_rng(1)
    n = 300
    data = pd.DataFrame({"label": rng.normal(100, 50, n), **{f"p_{m}": rng.uniform(0, 200, n) for m in blend.MODELS}})
    scored = spark.createDataFrame(data).repartition(4)
    grid = blend.cube_grid()
    got = blend.grid_mae(scored, grid, "sum").toPandas().set_index(["a_squared", "a_compact", "a_absolute"])
    p = data[[f"p_{m}" for m in blend.MODELS]].to_numpy()
    for a in grid[::50]:
        w = np.array(a) / sum(a)
        exp = np.mean(np.abs(data["label"].to_numpy() - p @ w))
        assert math.isclose(got.loc[a, "mae"], exp, rel_tol=1e-9)
        assert got.loc[a, "n_rows"] == n
    top = blend.top_blends(blend.grid_mae(scored, grid, "sum"), 4).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4]
    singles = [np.mean(np.abs(data["label"] - data[f"p_{m}"])) for m in blend.MODELS]
    assert top[0]["mae"] <= min(singles) + 1e-9


def test_fixed_blend_renormalises(spark):
    current = spark.createDataFrame(
        [(1, "gbt_squared", "test", 100.0), (1, "gbt_compact", "test", 50.0), (1, "gbt_absolute", "test", None),
         (2, "other", "test", 10.0), (3, "gbt_squared", "val", 5.0)],
        "row_id long, model string, split string, p double",
    )
    rows = {r["row_id"]: r for r in blend.blend_fixed(current).collect()}
    assert math.isclose(rows[1]["nins"], (0.88 * 100 + 0.10 * 50) / 0.98) and rows[1]["n_models"] == 2
    assert rows[2]["nins"] is None and 3 not in rows
    best = {r["row_id"]: r["nins"] for r in blend.blend_with(current, {"gbt_squared": 0.5, "gbt_compact": 0.5, "gbt_absolute": 0.0}).collect()}
    assert best[1] == 75.0 and best[2] is None


def test_compare_features_on_odd_tables(spark, odd):
    from irradiant.plans import readings

    r = {x["column_name"]: x for x in readings.compare_features(spark, odd).collect()}
    assert r["nins"]["in_train"] and not r["nins"]["in_test"] and r["nins"]["test_non_null"] is None
    assert r["coord1"]["train_rows"] == tables.read_table(spark, odd, "pv_readings").count()


def test_profile_counts_nan_and_sentinels(spark, odd):
    from irradiant.plans import readings

    raw = pd.read_parquet(os.path.join(odd, "pv_readings.parquet"))
    prof = {x["column_name"]: x for x in readings.readings_profile(spark, odd).collect()}
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    hum = pq.read_table(os.path.join(odd, "pv_readings.parquet")).column("humidity")
    assert prof["humidity"]["n_null"] == hum.null_count
    assert prof["humidity"]["n_nan"] == pc.sum(pc.is_nan(hum.drop_null())).as_py()
    assert prof["pressure"]["n_sentinel"] == int((raw["pressure"] == -9999).sum())
    assert prof["pv_id"]["n_distinct"] == raw["pv_id"].nunique()
    assert prof["temp_a"]["n_distinct"] == raw["temp_a"].dropna().nunique()




def test_site_drift_against_brute_force(spark, odd):
    from irradiant.plans import regions

    raw = pd.read_parquet(os.path.join(odd, "pv_readings.parquet"))
    loc = raw[raw.coord1.notna() & raw.coord2.notna()].sort_values("row_id")
    first = loc.groupby("pv_id").head(1).set_index("pv_id")[["coord1", "coord2"]]
    d = loc.join(first, on="pv_id", rsuffix="_0")
    d["dist"] = np.sqrt((d.coord1 - d.coord1_0) ** 2 + (d.coord2 - d.coord2_0) ** 2)
    exp = d.groupby("pv_id").agg(n=("dist", "size"), drift=("dist", "max"))
    got = regions.site_drift(spark, odd).toPandas().set_index("pv_id").loc[exp.index]
    assert (got.n_located.values == exp.n.values).all()
    assert np.allclose(got.max_drift.values, exp.drift.values)


def test_region_means_support_counts_rows(spark, odd):
    from irradiant.plans import regions

    support = regions.region_means_support(spark, odd)
    membership = {r["cluster"]: r["n_rows"] for r in regions.cluster_membership(spark, odd).collect()}
    totals = {r["cluster"]: r["n"] for r in support.groupBy("cluster").agg(F.sum("n_rows").alias("n")).collect()}
    assert totals == {c: n for c, n in membership.items() if c is not None and n > 0}


def test_drift_equals_largest_gap_of_sorted_samples(spark):
    rng = np.random.default_rng(7)
    a = pd.DataFrame({"x": np.r_[rng.normal(size=3000), np.nan], "y": np.repeat([0.0, 5.0, np.inf], [2000, 1000, 1])})
    b = pd.DataFrame({"x": rng.normal(0.3, 1.2, 2000), "y": rng.integers(0, 9, 2000).astype(float)})
    found = {r.column_name: r for r in quality.distribution_drift(spark.createDataFrame(a), spark.createDataFrame(b), ["x", "y"]).collect()}
    for c in ("x", "y"):
        one, two = np.sort(a[c].dropna()), np.sort(b[c])
        at = np.r_[one, two]
        gap = np.abs(np.searchsorted(one, at, "right") / len(one) - np.searchsorted(two, at, "right") / len(two)).max()
        assert found[c].drift == pytest.approx(gap, abs=1e-12)
    assert (found["x"].train_missing, found["x"].test_missing) == (1 / 3001, 0)
    empty = spark.createDataFrame(b).where("x > 99")
    assert quality.distribution_drift(empty, spark.createDataFrame(b), ["x"]).collect()[0]["drift"] is None


def test_blend_search_holds_few_errors_at_once():
    rng = np.random.default_rng(0)
    weights = np.array(blend.cube_grid(), dtype=float)
    weights /= weights.sum(axis=1, keepdims=True)
    rows = pd.DataFrame(rng.uniform(0, 900, (10_000, 4)), columns=["label", "a", "b", "c"])
    tracemalloc.start()
    [found] = blend._scorer(weights, ["a", "b", "c"])(iter([rows]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    errors = [np.abs(rows["label"] - rows[["a", "b", "c"]] @ w).sum() for w in weights[::100]]
    np.testing.assert_allclose(found["abs_sum"][::100], errors)
    assert peak < 16 << 20
