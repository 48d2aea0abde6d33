"""Blending the predictions of several models.

Weights apply to floored predictions.  The grid searches score every
candidate weight vector on the same validation rows: short blocks of rows are
scored against all candidates with one matrix product each, and only
per-candidate partial sums leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from irradiant.columns import ROW_ID

# Model names in blend order, and the fixed blend weights of each.
MODELS = ("gbt_squared", "gbt_compact", "gbt_absolute")
FIXED_WEIGHTS = {"gbt_squared": 0.88, "gbt_compact": 0.10, "gbt_absolute": 0.02}

# Candidate grids are parameters of the search, never data: refuse huge ones.
MAX_CANDIDATES = 100_000
# Errors of rows and candidates that are held at once.
BLOCK_ERRORS = 1 << 18


def wide_predictions(current: DataFrame, models: Sequence[str] = MODELS, split: str | None = None) -> DataFrame:
    """One row per reading with a column ``p_<model>`` per model (NULL when absent)."""
    rows = current if split is None else current.where(F.col("split") == split)
    return rows.groupBy(ROW_ID).agg(
        *[F.max(F.when(F.col("model") == m, F.col("p"))).alias(f"p_{m}") for m in models],
        *[F.max(F.when(F.col("model") == m, F.lit(1))).alias(f"has_{m}") for m in models],
    )


def blend_fixed(current: DataFrame, weights: Mapping[str, float] = FIXED_WEIGHTS, split: str = "test") -> DataFrame:
    """Fixed-weight blend per reading, renormalised over the models that have a prediction.

    ``nins = sum(w * p) / sum(w)`` over models with non-NULL ``p``; NULL when
    no model has one or their weights are all 0.  ``n_models`` counts the
    models with a prediction.  Models missing from ``weights`` weigh 0.
    """
    w = F.lit(0.0)
    for name, value in weights.items():
        w = F.when(F.col("model") == name, F.lit(float(value))).otherwise(w)
    rows = current.where(F.col("split") == split).withColumn("_w", w)
    used = F.col("p").isNotNull()
    agg = rows.groupBy(ROW_ID).agg(
        F.sum(F.when(used, F.col("_w") * F.col("p"))).alias("_num"),
        F.sum(F.when(used, F.col("_w"))).alias("_den"),
        F.count("p").cast("int").alias("n_models"),
    )
    nins = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den"))
    return agg.select(ROW_ID, nins.alias("nins"), "n_models")


def simplex_grid(n_models: int = 3, steps: int = 10) -> list[tuple[int, ...]]:
    """Integer vectors with entries in 0..steps summing to ``steps`` (weights ``a / steps``)."""
    return [a for a in product(range(steps + 1), repeat=n_models) if sum(a) == steps]


def cube_grid(n_models: int = 3, steps: int = 10) -> list[tuple[int, ...]]:
    """Distinct gcd-reduced non-zero integer vectors of ``{0..steps}^n`` (weights ``a / sum(a)``)."""
    seen = set()
    for a in product(range(steps + 1), repeat=n_models):
        if not any(a):
            continue
        g = 0
        for x in a:
            g = gcd(g, x)
        seen.add(tuple(x // g for x in a))
    return sorted(seen)


def _scorer(weights: np.ndarray, pcols: list[str]):
    block = max(1, BLOCK_ERRORS // len(weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(weights.shape[0])
        n = 0
        for b in batches:
            if len(b) == 0:
                continue
            preds, labels = b[pcols].to_numpy(dtype=float), b["label"].to_numpy(dtype=float)
            for at in range(0, len(b), block):
                err = preds[at : at + block] @ weights.T
                err -= labels[at : at + block, None]
                sums += np.abs(err, out=err).sum(axis=0)
            n += len(b)
        if n:
            yield pd.DataFrame({"candidate": np.arange(weights.shape[0]), "abs_sum": sums, "n": n})

    return score


def grid_mae(
    scored: DataFrame, candidates: Sequence[Sequence[int]], normalise: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Validation MAE of every candidate blend.

    ``scored`` has ``label`` and ``p_<model>`` for each model, all non-NULL.
    ``normalise`` is ``"steps"`` (weights ``a / 10``) or ``"sum"``
    (weights ``a / sum(a)``).  Output: the integer vector ``a_<model>``, the
    weights ``w_<model>``, ``mae`` and ``n_rows``.
    """
    if len(candidates) > MAX_CANDIDATES:
        raise ValueError("candidate grid too large")
    ints = np.array(candidates, dtype=float)
    if normalise == "sum":
        weights = ints / ints.sum(axis=1, keepdims=True)
    else:
        weights = ints / 10.0
    pcols = [f"p_{m}" for m in models]
    spark = scored.sparkSession
    partial = scored.select("label", *pcols).mapInPandas(
        _scorer(weights, pcols), "candidate int, abs_sum double, n long"
    )
    totals = partial.groupBy("candidate").agg(F.sum("abs_sum").alias("_s"), F.sum("n").alias("n_rows"))
    rows = [
        (i, *[int(x) for x in ints[i]], *[float(x) for x in weights[i]]) for i in range(len(candidates))
    ]
    short = [m.removeprefix("gbt_") for m in models]
    schema = "candidate int, " + ", ".join(f"a_{s} int" for s in short) + ", " + ", ".join(f"w_{s} double" for s in short)
    grid = F.broadcast(spark.createDataFrame(rows, schema))
    out = grid.join(totals, "candidate", "left").select(
        *[f"a_{s}" for s in short], *[f"w_{s}" for s in short],
        (F.col("_s") / F.col("n_rows")).alias("mae"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
    return out


def top_blends(search: DataFrame, k: int = 4, models: Sequence[str] = MODELS) -> DataFrame:
    """The ``k`` candidates with the smallest MAE, ties to the smaller integer vector, ranked from 1."""
    short = [m.removeprefix("gbt_") for m in models]
    order = [F.col("mae").asc_nulls_last()] + [F.col(f"a_{s}").asc() for s in short]
    best = search.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *[f"a_{s}" for s in short], *[f"w_{s}" for s in short], "mae"
    )


def blend_with(current: DataFrame, weights: Mapping[str, float], split: str = "test") -> DataFrame:
    """``nins = sum(w * p)`` over the models with positive weight.

    NULL when any such model has no prediction for the reading; models with
    weight 0 are ignored even when absent.
    """
    used = {m: w for m, w in weights.items() if w > 0}
    if not used:
        raise ValueError("all blend weights are 0")
    rows = current.where(F.col("split") == split)
    wide = rows.groupBy(ROW_ID).agg(
        *[F.max(F.when(F.col("model") == m, F.col("p"))).alias(f"p_{m}") for m in used]
    )
    total = None
    for m, w in used.items():
        term = F.lit(float(w)) * F.col(f"p_{m}")
        total = term if total is None else total + term
    return wide.select(ROW_ID, total.alias("nins"))
