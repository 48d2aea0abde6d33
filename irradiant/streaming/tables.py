"""Stream sources and replay-safe sinks.

Micro-batch sinks here are idempotent per batch id: a batch replayed after a
failure overwrites exactly what its first attempt wrote.  Keyed tables are
kept as numbered versions; a version is complete once Spark's commit marker
``_SUCCESS`` exists, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: a single ``name.parquet`` file, or a folder of Parquet files.

    The folder is looked up through Hadoop's file system, so local and
    cluster storage behave alike.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    base = folder.rstrip("/")
    jvm, single, fs = _fs(spark, f"{base}/{name}.parquet")
    if fs.exists(single):
        if fs.getFileStatus(single).isFile():
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
        return reader.parquet(f"{base}/{name}.parquet")
    return reader.parquet(f"{base}/{name}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions of a keyed table, oldest first."""
    jvm, path, fs = _fs(spark, table_dir)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    found = versions(spark, table_dir)
    if not found:
        return None
    return spark.read.parquet(f"{table_dir}/v={found[-1]}")


def upsert(batch: DataFrame, table_dir: str, keys: list[str], batch_id: int) -> None:
    """Write version ``batch_id``: the newest earlier version with the batch's keys replaced by its rows."""
    spark = batch.sparkSession
    earlier = [v for v in versions(spark, table_dir) if v < batch_id]
    if earlier:
        previous = spark.read.parquet(f"{table_dir}/v={earlier[-1]}")
        merged = previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    else:
        merged = batch
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")


def append_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch's rows under ``batch=<id>``, replacing any earlier attempt of the same batch."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """All appended batches (with their ``batch`` column), optionally only those before ``before``."""
    jvm, path, fs = _fs(spark, table_dir)
    if not fs.exists(path) or not [s for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")]:
        return None
    df = spark.read.option("basePath", table_dir).parquet(f"{table_dir}/batch=*")
    return df if before is None else df.where(F.col("batch") < before)


def run_to_end(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until all input is processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
