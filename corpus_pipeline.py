"""A corpus pipeline: toxic documents, repeated passages, near copies and benchmark leaks go, then sources are mixed.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet and reads it back for the next one, so
that a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irradiant.llm import decontaminate, line_dedup, mixing, queries, simhash, toxicity
from irradiant.llm.tables import stored
from irradiant.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose most toxic token is likelier clean than not."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.without_toxic(docs, queries.toxicity_model(docs, labels))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each passage only where it occurs first; ``n_chars`` follows the text."""
    kept = line_dedup.without_repeated_passages(docs, queries.PASSAGE_WORDS)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontaminate.without_contaminated(docs, items, queries.WINDOW_WORDS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, sources interleaved by target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
