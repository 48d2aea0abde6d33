"""Structured Streaming jobs over the readings and prediction tables.

Each job keeps its progress (and aggregate state) in a checkpoint folder, so
a stop and restart resumes where it ended.  Run once to the end, each gives
the same table as its batch counterpart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irradiant.columns import (
    CLUSTER, COORDS, FORECAST_SCHEMA, HOUR, PREDICTIONS_SCHEMA, READINGS_SCHEMA, REGION_MEASURES, ROW_ID, SITE, TIME,
)
from irradiant.functions.missing import nan_to_null
from irradiant.functions.spatial import Centroid, collect_centroids, nearest_centroid
from irradiant.functions.time import hour_bucket, to_utc
from irradiant.operators import quality
from irradiant.session import run_folder
from irradiant.sources import tables
from irradiant.streaming.tables import append_batch, read_batches, read_latest, read_stream, run_to_end, upsert


def normalize_readings(df: DataFrame) -> DataFrame:
    """NaN doubles as NULL and the UTC time added; strings and all other values unchanged."""
    return nan_to_null(df).withColumn("time_utc", to_utc(TIME))


# ---- ingest ---------------------------------------------------------------------------------

def ingest_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append readings from ``source_dir`` to the Parquet table ``sink`` exactly once."""
    stream = normalize_readings(read_stream(spark, source_dir, "pv_readings", READINGS_SCHEMA, files_per_batch))
    run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training readings ingested as an append stream into the readings table."""
    folder = run_folder(spark, "stream_ingest")
    ingest_stream(spark, tables_dir, f"{folder}/readings", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/readings")


# ---- de-duplication -------------------------------------------------------------------------

def dedup_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append only the first arrival of each set of copies, across batches.

    Within a batch the smallest ``row_id`` of each copy set is kept; rows
    matching an earlier batch's output (NULL equal to NULL, NaN to NaN) are
    dropped.  Arrival order is ``row_id`` order, so the kept row is the first.
    """
    stream = read_stream(spark, source_dir, "pv_readings", READINGS_SCHEMA, files_per_batch)
    content = [c for c in READINGS_SCHEMA.names if c != ROW_ID]

    def merge(batch: DataFrame, batch_id: int) -> None:
        first = quality.drop_copies(batch)
        seen = read_batches(batch.sparkSession, sink, before=batch_id)
        if seen is not None:
            cond = [first[c].eqNullSafe(seen[c]) for c in content]
            first = first.join(seen.select(*content), cond, "left_anti")
        append_batch(first, sink, batch_id)

    run_to_end(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def stream_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training readings without re-sent copies, de-duplicated as they stream in."""
    folder = run_folder(spark, "stream_dedup")
    dedup_stream(spark, tables_dir, f"{folder}/readings", f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/readings").drop("batch")


# ---- keyed upserts --------------------------------------------------------------------------

def latest_site_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep one row per site: its reading with the largest ``(time, row_id)``."""
    stream = read_stream(spark, source_dir, "pv_readings", READINGS_SCHEMA, files_per_batch)
    latest = stream.groupBy(SITE).agg(F.max(F.struct(TIME, ROW_ID, F.nanvl("nins", F.lit(None).cast("double")).alias("nins"))).alias("_l"))
    rows = latest.select(SITE, "_l.row_id", "_l.time", "_l.nins")
    run_to_end(
        rows.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: upsert(b, table, [SITE], i))
        .option("checkpointLocation", checkpoint)
    )


def stream_latest_site_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's most recent training reading, kept up to date as readings stream in."""
    folder = run_folder(spark, "stream_latest_site")
    latest_site_stream(spark, tables_dir, f"{folder}/latest", f"{folder}/checkpoint")
    return read_latest(spark, f"{folder}/latest")


def merge_predictions_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Upsert prediction lines into a table keyed by ``(row_id, model)``, the latest scoring winning."""
    stream = read_stream(spark, source_dir, "pv_model_preds", PREDICTIONS_SCHEMA, files_per_batch)
    pred = F.nanvl("pred", F.lit(None).cast("double")).alias("pred")
    current = stream.groupBy(ROW_ID, "model").agg(F.max(F.struct("scored_at", "split", pred)).alias("_l"))
    rows = current.select(ROW_ID, "model", "_l.split", "_l.pred", "_l.scored_at")
    run_to_end(
        rows.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: upsert(b, table, [ROW_ID, "model"], i))
        .option("checkpointLocation", checkpoint)
    )


def stream_merge_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current prediction per reading and model, merged from a stream of scoring lines."""
    folder = run_folder(spark, "stream_merge_predictions")
    merge_predictions_stream(spark, tables_dir, f"{folder}/current", f"{folder}/checkpoint")
    return read_latest(spark, f"{folder}/current")


# ---- hourly region means --------------------------------------------------------------------

def hourly_means_stream(
    spark: SparkSession, source_dir: str, cents: list[Centroid], folder: str, files_per_batch: int | None = None
) -> None:
    """Maintain hourly region means as readings arrive.

    State is kept per ``(site, hour)``: sums and counts of the measures and
    the site's earliest located reading seen so far.  A site's region is only
    known once a located reading arrives, so the result is recomputed from
    that state after each batch: sites located late still count with all
    their earlier rows, and a late reading still lands in its own hour.
    """
    stream = nan_to_null(read_stream(spark, source_dir, "pv_readings", READINGS_SCHEMA, files_per_batch))
    x, y = COORDS
    located = F.col(x).isNotNull() & F.col(y).isNotNull()
    aggs = []
    for m in REGION_MEASURES:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
    aggs.append(F.min(F.when(located, F.struct(ROW_ID, x, y))).alias("_loc"))
    state = stream.withColumn(HOUR, hour_bucket()).groupBy(SITE, HOUR).agg(*aggs)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{folder}/site_hours", [SITE, HOUR], batch_id)
        site_hours = batch.sparkSession.read.parquet(f"{folder}/site_hours/v={batch_id}")
        where = site_hours.groupBy(SITE).agg(F.min("_loc").alias("_loc")).where(F.col("_loc").isNotNull())
        best = nearest_centroid(F.col("_loc.coord1"), F.col("_loc.coord2"), cents)
        clusters = where.select(SITE, best["cluster"].alias(CLUSTER))
        joined = site_hours.join(clusters, SITE)
        means = joined.groupBy(HOUR, CLUSTER).agg(
            *[(F.sum(f"{m}_sum") / F.sum(f"{m}_n")).alias(m) for m in REGION_MEASURES]
        )
        means = means.withColumns({m: F.when(F.col(m).isNotNull(), F.col(m)) for m in REGION_MEASURES})
        means.write.mode("overwrite").parquet(f"{folder}/means/v={batch_id}")

    run_to_end(
        state.writeStream.outputMode("update").foreachBatch(refresh).option("checkpointLocation", f"{folder}/checkpoint")
    )


def stream_cluster_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly region means of the training readings, maintained as they stream in."""
    folder = run_folder(spark, "stream_hourly_means")
    cents = collect_centroids(tables.centroids(spark, tables_dir))
    hourly_means_stream(spark, tables_dir, cents, folder)
    return read_latest(spark, f"{folder}/means")




# ---- scoring --------------------------------------------------------------------------------

def score_stream(spark: SparkSession, source_dir: str, model_dir: str, regions, sink: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Score forecast readings as they arrive with every saved model; append ``(row_id, model, prediction)``.

    Features that need other rows (per-site and per-region fills, site
    regions) use the rows of the batch; training statistics are fixed.
    """
    from irradiant.plans.features import engineer_features
    from irradiant.plans.scoring import score_models

    stream = nan_to_null(read_stream(spark, source_dir, "pv_test_readings", FORECAST_SCHEMA, files_per_batch))

    def score(batch: DataFrame, batch_id: int) -> None:
        feats = engineer_features(regions.transform(batch))
        append_batch(score_models(batch.sparkSession, model_dir, feats), sink, batch_id)

    run_to_end(stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint))


def stream_score_readings(spark: SparkSession, tables_dir: str, rounds: int | None = None) -> DataFrame:
    """Train and save the models, then score forecast readings arriving as a stream."""
    from irradiant.models import boosting
    from irradiant.plans import training

    prep = training.cached_split_features(spark, tables_dir)
    folder = run_folder(spark, "stream_score")
    for growth in boosting.MODELS:
        training.fit_and_predict(prep, growth.shortened(rounds), f"{folder}/models")
    score_stream(spark, tables_dir, f"{folder}/models", prep.regions, f"{folder}/scores", f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/scores").drop("batch")
