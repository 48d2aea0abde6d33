"""Reading the project tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from irradiant.columns import TABLE_SCHEMAS
from irradiant.functions.missing import nan_to_null


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as stored (NaN kept)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with the columns that its files really have, in their declared types where declared."""
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = {f.name: f.dataType for f in TABLE_SCHEMAS.get(name, [])}
    return df.select([df[c].cast(declared[c]).alias(c) if c in declared else df[c] for c in df.columns])


def read_clean(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with every NaN double turned into NULL."""
    return nan_to_null(read_table(spark, tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training readings, NaN as NULL."""
    return read_clean(spark, tables_dir, "pv_readings")


def forecast_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled readings to forecast, NaN as NULL."""
    return read_clean(spark, tables_dir, "pv_test_readings")


def centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pv_centroids")


def model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_clean(spark, tables_dir, "pv_model_preds")


def submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pv_submission")
