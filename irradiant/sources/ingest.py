"""Loading readings with a declared schema into keyed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from irradiant.columns import COORDS, FORECAST_SCHEMA, READINGS_SCHEMA, ROW_ID, TIME
from irradiant.functions.missing import nan_to_null
from irradiant.functions.time import to_utc


def source_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    """Column names stored in the source (a Parquet footer, or a CSV header line)."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path).limit(0).columns
    return spark.read.format(fmt).load(path).columns


def load_readings(spark: SparkSession, path: str, schema: T.StructType = READINGS_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read readings with ``schema`` declared; fail if the source lacks a coordinate column.

    NaN doubles become NULL; every other value, strings included, passes as
    stored.  ``time_utc`` is the reading's Seoul wall-clock time as a UTC
    wall-clock time.
    """
    present_cols = set(source_columns(spark, path, fmt))
    missing = [c for c in COORDS if c not in present_cols]
    if missing:
        raise ValueError(f"source {path} lacks coordinate columns {missing}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    df = reader.format(fmt).load(path)
    return nan_to_null(df).withColumn("time_utc", to_utc(TIME))


def write_keyed(df: DataFrame, path: str, key: str = ROW_ID) -> str:
    """Write a table range-partitioned and sorted by ``key``, so files hold disjoint key ranges."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return path


def ingest(spark: SparkSession, path: str, out: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    table = load_readings(spark, path, schema, fmt)
    write_keyed(table, out)
    return spark.read.parquet(out)


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the training readings, normalise missing values, add UTC time and write the readings table."""
    from irradiant.session import run_folder
    from irradiant.sources.tables import table_path

    return ingest(spark, table_path(tables_dir, "pv_readings"), run_folder(spark, "ingest") + "/readings", READINGS_SCHEMA)


def ingest_forecast_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the readings to forecast, normalise missing values, add UTC time and write them."""
    from irradiant.session import run_folder
    from irradiant.sources.tables import table_path

    return ingest(
        spark, table_path(tables_dir, "pv_test_readings"), run_folder(spark, "ingest") + "/forecast", FORECAST_SCHEMA
    )
