"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is split into windows of consecutive words.  A document
contains a window only if it contains every shingle of it, so it is enough to
look where the window's rarest shingle occurs: that one shingle is the prefix
which the join needs.  The place of the shingle in the window gives the only
position where the window can start; positions outside the document are
dropped, and the rest are verified shingle by shingle, which compares all words.

Everything is expressed in DataFrame operations.  Documents are split into
words once to find shingles of the benchmark and once to count words; all
other steps work on the few matching positions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from irradiant.llm.tables import stored

# Everything between words: ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def text_words(text: str | Column) -> Column:
    """Words of a text with A-Z in lower case; NULL has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), SEPARATORS), "")


def shingles(words: str, size: int) -> Column:
    """Every ``size`` consecutive words of an array, joined by spaces."""
    if size == 1:
        return F.col(words)
    joined = F.transform(words, lambda word, i: F.concat_ws(" ", word, *(F.get(words, i + k) for k in range(1, size))))
    return F.slice(joined, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))


def benchmark_windows(items: DataFrame, window: int, key: str = "item_id") -> DataFrame:
    """``item``, ``words`` and ``length`` of every window of every item; an item with fewer words is one window."""
    items = items.select(F.col(key).alias("item"), text_words("text").alias("all")).filter("size(all) > 0")
    items = items.withColumn("length", F.least(F.size("all"), F.lit(window)))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("all") - F.col("length"))))
    return starts.select("item", F.slice("all", F.col("start") + 1, F.col("length")).alias("words"), "length")


def window_hits(docs: DataFrame, items: DataFrame, window: int, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """``doc``, ``item``, ``start`` and ``stop`` (in words, stop exclusive) of every window that occurs in a document."""
    windows = benchmark_windows(items, window, item_key)
    windows = windows.select(F.array_join("words", " ").alias("window"), "item", "words", "length", F.least("length", F.lit(SHINGLE)).alias("size"))
    windows = stored(windows.distinct(), "benchmark-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    parts = [
        windows.filter(F.col("size") == size).select("window", "length", "size", F.posexplode(shingles("words", size)).alias("offset", "shingle"))
        for size in sizes
    ]
    if not parts:
        return docs.select(document(key).alias("doc"), F.lit(None).cast(items.schema[item_key].dataType).alias("item"), F.lit(0).alias("start"), F.lit(0).alias("stop")).limit(0)
    tokens = parts[0]
    for part in parts[1:]:
        tokens = tokens.unionByName(part)
    tokens = stored(tokens.distinct(), "benchmark-shingles")

    texts = docs.select(document(key).alias("doc"), text_words("text").alias("words"))
    found = None
    for size in sizes:
        # hashes are small enough to reach every task in most cases; later joins compare the words
        wanted = stored(tokens.filter(F.col("size") == size).select(F.xxhash64("shingle").alias("hash")).distinct(), "benchmark-hashes")
        places = texts.select("doc", F.size("words").alias("n_words"), F.posexplode(shingles("words", size)).alias("pos", "shingle"))
        matches = places.withColumn("hash", F.xxhash64("shingle")).join(wanted, "hash").drop("hash").withColumn("size", F.lit(size))
        found = matches if found is None else found.unionByName(matches)
    found = stored(found, "shingle-places")

    # the rarest shingle of each window leads to the places where the window may start
    counts = found.groupBy("size", "shingle").agg(F.count("*").alias("uses"))
    ranked = tokens.join(counts, ["size", "shingle"], "left").groupBy("window", "length", "size")
    prefix = ranked.agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "offset")).alias("rare"))
    prefix = prefix.select("window", "length", "size", "rare.shingle", "rare.offset")
    starts = found.join(prefix, ["size", "shingle"]).withColumn("start", F.col("pos") - F.col("offset"))
    starts = starts.filter("start >= 0 and start + length <= n_words").select("doc", "window", "length", "size", "start")

    # shingles side by side, and the last one, cover all words of a window
    last = F.col("length") - F.col("size")
    needed = tokens.filter((F.col("offset") % F.col("size") == 0) | (F.col("offset") == last)).select("window", "offset", "shingle")
    checks = starts.join(needed, "window").withColumn("pos", F.col("start") + F.col("offset"))
    agreed = checks.join(found.select("doc", "pos", "size", "shingle"), ["doc", "pos", "size", "shingle"])
    whole = agreed.groupBy("doc", "window", "length", "size", "start").agg(F.count_distinct("offset").alias("agreed"))
    whole = whole.filter(F.col("agreed") == F.ceil((F.col("length") - F.col("size")) / F.col("size")) + 1)
    return whole.join(windows.select("window", "item"), "window").select("doc", "item", "start", (F.col("start") + F.col("length")).alias("stop"))


def document(key: str) -> Column:
    """Identity of a row by key and text, so that rows that share a key keep apart and NULL keys take part."""
    return F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("text"))


def contamination(docs: DataFrame, items: DataFrame, window: int, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """For every row of ``docs``: ``key``, ``n_words``, ``n_hit`` (words inside an occurring window) and ``items`` (their ids, sorted as strings).

    NULL texts have no words.  Items without words or id are not reported;
    words hit by an item without id still count.  Other columns are not read.
    """
    hits = stored(window_hits(docs, items, window, key, item_key), "window-hits")
    before = W.partitionBy("doc").orderBy("start", "stop").rowsBetween(W.unboundedPreceding, -1)
    spans = hits.select("doc", "start", "stop").distinct().withColumn("covered", F.greatest(F.coalesce(F.max("stop").over(before), F.lit(0)), "start"))
    words = spans.groupBy("doc").agg(F.sum(F.greatest(F.col("stop") - F.col("covered"), F.lit(0))).alias("n_hit"))
    named = hits.groupBy("doc").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    found = stored(words.join(named, "doc"), "contaminated")
    rows = docs.select(F.col(key), document(key).alias("doc"), F.size(text_words("text")).cast("long").alias("n_words"))
    return rows.join(found, "doc", "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """The rows of ``docs`` in which no window of an item occurs, all columns unchanged.  NULL texts have no words and stay."""
    found = stored(window_hits(docs, items, window, key, item_key).select("doc").distinct(), "contaminated")
    return docs.join(found, document(key) == found["doc"], "left_anti").select(docs.columns)
