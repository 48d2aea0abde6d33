"""Stages stored between steps, and joins of a large table with a table derived from it.

A stored stage is a Parquet table, so later steps read only the columns they
need and Spark knows its real size: a small side is broadcast, a large one
shuffles on the join's keys, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from irradiant.session import run_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back."""
    path = run_folder(df.sparkSession, "stages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``small``, a derived table that is stored first, to ``big``."""
    return big.join(materialize(small), on, how)
