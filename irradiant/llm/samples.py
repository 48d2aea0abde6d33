"""Folds and bounded samples of labelled documents that models are fitted on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are scored but not trained on, which bounds the sample's size.
MAX_SAMPLE_CHARS = 50_000


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key's text, modulo ``folds``; a NULL key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id") -> pa.Table:
    """Columns ``text`` and ``label`` of about ``per_class`` documents for each label value, on the driver.

    Rows are chosen by a hash of their key, so that every run takes the same
    ones.  NULL keys, labels and texts are left out.  The size is bounded by the
    number of label values, twice ``per_class`` and ``MAX_SAMPLE_CHARS``.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    sizes = labels.groupBy("label").count()
    classes = sizes.count()
    if not classes:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string())})
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.join(F.broadcast(sizes), "label").filter(draw < per_class / F.col("count")).select("key", "label")
    chosen = chosen.limit(2 * per_class * classes)
    texts = docs.select(F.col(key).alias("key"), "text").filter(F.length("text") <= MAX_SAMPLE_CHARS)
    sample = texts.join(F.broadcast(chosen), "key").select("key", "text", "label").toArrow()
    return sample.sort_by([("key", "ascending"), ("text", "ascending")]).select(["text", "label"])
