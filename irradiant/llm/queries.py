"""Corpus jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

They apply the operators with production settings to whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irradiant.llm import (
    context_mixing, decontaminate, language, line_dedup, mixing, nearest, packing, periodic_runs, quality, secret_scan, simhash,
    source_divergence, toxicity,
)
from irradiant.llm.samples import fold, labelled_sample
from irradiant.sources.tables import table_path

# Labelled documents of each class that a classifier is fitted on.
QUALITY_SAMPLE, TOXICITY_SAMPLE, LANGUAGE_SAMPLE = 1500, 1500, 700
# Fewest words of a repeated passage that is removed.
PASSAGE_WORDS = 40
SHINGLE_WORDS, FINGERPRINT_BITS = 3, 2
WINDOW_WORDS = 10
SEQUENCE_TOKENS = 2048


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality (1, not 0), learned from two thirds of those labelled so."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels").filter("quality IN (0, 1)")
    sample = labelled_sample(docs, labels.filter(fold("doc_id", 3) != 1), "quality", QUALITY_SAMPLE)
    scores = quality.classify(docs, quality.train_classifier(sample, [0, 1]), 1)
    return _judged(scores, 3, 1)


def _judged(scores: DataFrame, folds: int, held: int) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    others = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", (fold("doc_id", folds) == held).alias("held_out"), "score", predicted, *others)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those that state theirs."""
    docs = _read(spark, tables_dir, "documents")
    sample = labelled_sample(docs, docs.filter(fold("doc_id", 3) != 1), "lang", LANGUAGE_SAMPLE)
    found = language.identify(docs, language.train_filters(sample))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_neighbours(_read(spark, tables_dir, "embeddings"), every=100, k=10)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many words that took out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_passages(docs, PASSAGE_WORDS, removed="removed_words")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in an order that interleaves their sources by the square root of their sizes."""
    return mixing.mix_sources(_read(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, a digest of those in plain sight, and all spans."""
    found = secret_scan.scan(_read(spark, tables_dir, "documents"))
    plain = F.filter("secrets", lambda s: ~s["decoded"])
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document under a model of six sevenths of them, and under their word frequencies."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held = fold("doc_id", 7) == 2
    model = context_mixing.train_language_model(docs.filter(~held))
    return context_mixing.text_scores(docs, model).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ChainField:
    """The toxic-span model, learned from four fifths of the labelled documents."""
    return toxicity.train_field(labelled_sample(docs, labels.filter(fold("doc_id", 5) != 0), "toxic", TOXICITY_SAMPLE))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and its offending spans."""
    docs = _read(spark, tables_dir, "documents")
    return _judged(toxicity.toxic_scores(docs, toxicity_model(docs, _read(spark, tables_dir, "labels"))), 5, 0)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which items."""
    docs, items = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark")
    found = decontaminate.contamination(docs, items, WINDOW_WORDS)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_read(spark, tables_dir, "documents"), tokenizer, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the terms that set each source off."""
    return source_divergence.divergence(_read(spark, tables_dir, "documents"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: how many, the longest, and digests of all runs and of the collapsed text."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
