"""Scored predictions: the current line per reading and model, validation errors and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from irradiant.columns import LABEL, ROW_ID, SITE, TIME
from irradiant.functions.missing import floor_at_zero, present
from irradiant.operators.ranking import quantile_values


def latest_predictions(preds: DataFrame) -> DataFrame:
    """One line per ``(row_id, model)``: the one with the largest ``scored_at``.

    Lines equal in ``(row_id, model, scored_at)`` are copies, so the maximum
    of a struct led by ``scored_at`` picks a whole line.  Rows are first
    hash-partitioned on ``row_id`` alone: the aggregation and any later
    per-reading step (blends, joins on ``row_id``) then share one shuffle.
    Running it again on its own output changes nothing.
    """
    return (
        preds.repartition(ROW_ID)
        .groupBy(ROW_ID, "model")
        .agg(F.max(F.struct("scored_at", "split", "pred")).alias("_l"))
        .select(ROW_ID, "model", "_l.split", "_l.pred", "_l.scored_at")
    )


def upsert_predictions(current: DataFrame | None, scored: DataFrame) -> DataFrame:
    """The table ``current``, keyed by ``(row_id, model)``, with newly ``scored`` lines merged in; the latest scoring wins."""
    return latest_predictions(scored if current is None else current.unionByName(scored))


def current_floored(preds: DataFrame) -> DataFrame:
    """Latest prediction per reading and model as ``p``, floored at 0 (NULL stays NULL)."""
    return latest_predictions(preds).select(ROW_ID, "model", "split", floor_at_zero("pred").alias("p"))


def validation_scored(current: DataFrame, readings: DataFrame, extra: Sequence[str] = (SITE, TIME)) -> DataFrame:
    """Validation lines with a prediction and a label: ``(row_id, model, p, label, extra...)``.

    The label is the reading's raw ``nins``; readings without one drop out.
    """
    val = current.where((F.col("split") == "val") & F.col("p").isNotNull())
    labels = readings.where(present(LABEL)).select(ROW_ID, F.col(LABEL).alias("label"), *extra)
    return val.join(labels, ROW_ID, "inner").select(ROW_ID, "model", "p", "label", *extra)


def mae_by(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean absolute error and row count per key."""
    return scored.groupBy(*keys).agg(
        F.avg(F.abs(F.col("label") - F.col("p"))).alias("mae"), F.count(F.lit(1)).alias("n_rows")
    )


def top_by_error(errors: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest ``mae``, ties to the smaller key, ranked from 1."""
    best = errors.orderBy(F.col("mae").desc(), F.col(key).asc()).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mae").desc(), F.col(key).asc())).cast("int"))


def prediction_coverage(current: DataFrame, template: DataFrame) -> DataFrame:
    """Per model: distinct template readings, and how many of them have a usable prediction."""
    ids = template.select(ROW_ID).distinct()
    n_template = ids.count()
    usable = current.where(F.col("p").isNotNull()).select(ROW_ID, "model")
    hits = ids.join(usable, ROW_ID, "inner").groupBy("model").agg(F.count(F.lit(1)).alias("n_predicted"))
    models = current.select("model").distinct()
    return models.join(hits, "model", "left").select(
        "model",
        F.lit(n_template).cast("bigint").alias("n_template"),
        F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted"),
        (F.lit(n_template) - F.coalesce("n_predicted", F.lit(0))).cast("bigint").alias("n_missing"),
    )


def prediction_ranges(blend: DataFrame, labelled: DataFrame, forecast: DataFrame, tenths: int = 9) -> DataFrame:
    """``(row_id, nins, lower, upper)`` for every row of ``forecast``: its blend and a range around it.

    ``labelled`` rows with a blend and a label give the errors.  The range is as wide as the error that ``tenths`` tenths
    of those in the same hour of day do not exceed, counted exactly.  ``blend`` is ``(row_id, nins)``; a row without one
    has no range, nor has an hour without errors.  No lower end is below 0.
    """
    errors = labelled.where(present(LABEL)).select(ROW_ID, F.hour(TIME).alias("_hour"), F.col(LABEL).alias("_label"))
    errors = errors.join(blend.where(F.col(LABEL).isNotNull()), ROW_ID).select("_hour", F.abs(F.col("_label") - F.col(LABEL)).alias("_width"))
    widths = quantile_values(errors, ["_hour"], "_width", F.expr(f"({tenths} * n + 9) div 10"))
    out = forecast.select(ROW_ID, F.hour(TIME).alias("_hour")).join(blend, ROW_ID, "left").join(F.broadcast(widths), "_hour", "left")
    lower, upper = floor_at_zero(F.col(LABEL) - F.col("_width")), F.col(LABEL) + F.col("_width")
    return out.select(ROW_ID, LABEL, lower.alias("lower"), upper.alias("upper"))
