"""How far the sources of a language differ in their words.

A group is one source's documents in one language.  Each group has a share of
every term of the language, and two groups are as far apart as the sum of the
differences of their shares.  That is a product of a sparse group-by-term table
with itself, worked out row by row (Gustavson's method): a group goes through
its terms, looks up who else has each one in an index by term, and adds the
difference to one slot per peer.  Pairs of postings are never rows of their own.

A group without a term still has a small share of it, its baseline.  What the
index does not hold is therefore added from the baselines alone, by a sorted
lookup instead of a pass over the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from irradiant.llm.tables import stored
from irradiant.llm.text import text_blocks

BLOCK_BYTES = 1 << 23
SHARE_UNITS = 1_000_000_000
# Entries of the index that one task holds: more where a language has many sources, as each task adds to every distance.
INDEX_ENTRIES, MOST_ENTRIES = 50_000, 2_000_000
# Everything in ASCII but letters.
NO_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])

# The same result from plain SQL, for tables ``documents`` of moderate size.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (
    SELECT lang, coalesce(n, 0) AS n, coalesce(v, 0) AS v
    FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN (SELECT lang, sum(n) AS n, count(*) AS v FROM kept GROUP BY lang) USING (lang)
), counts AS (SELECT lang, source, term, count(*) AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
    SELECT lang, source, coalesce(sum(c), 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT g.lang, g.source, k.term, coalesce(c, 0) AS c,
           1 + 1000000000::HUGEINT * (coalesce(c, 0) + 5) // (g.n + 5 * l.v)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (k.n + 5) // (l.n + 5 * l.v)::HUGEINT AS q
    FROM groups g JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts USING (lang, source, term)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN (
        SELECT x.lang AS shared, x.source AS one, y.source AS other, sum(abs(x.p - y.p)) AS d
        FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL
    ) ON a.lang = shared AND a.source = one AND b.source = other
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def _term_counts(docs: DataFrame) -> DataFrame:
    """``n`` uses of each term in ``docs`` documents of a language and source; a group may have several rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, "text", BLOCK_BYTES):
                starts, ends, first = texts.words(NO_LETTER)
                if not len(starts):
                    continue
                offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
                letters = texts.data[~NO_LETTER[texts.data]]
                coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
                terms = len(coded.dictionary)
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                used, uses = np.unique(doc * terms + coded.indices.to_numpy(), return_counts=True)
                groups = pa.StructArray.from_arrays([rows.column(0), rows.column(1)], ["lang", "source"])
                langs, sources = (groups.field(i).dictionary_encode() for i in range(2))
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                keys, which = np.unique(group[used // terms] * terms + used % terms, return_inverse=True)
                lang, source = np.divmod(keys // terms, len(sources.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.dictionary.take(pa.array(lang)),
                        sources.dictionary.take(pa.array(source)),
                        coded.dictionary.take(pa.array(keys % terms)),
                        pa.array(np.bincount(which, uses).astype(np.int64)),
                        pa.array(np.bincount(which)),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(count: Column | str, total: Column | str, terms: Column | str, smoothing: int) -> Column:
    """Share of a term in billionths, at least 1, in whole numbers of any size."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(25,0)")
    share = F.call_function("div", F.lit(SHARE_UNITS) * (wide(count) + smoothing), wide(total) + smoothing * wide(terms))
    return F.lit(1) + share


def _distances(entries: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each group its number and what it adds to its distance from every group, over the terms of ``entries``.

    Half of each distance comes from either side: the two groups' values have to be added up.
    """
    heads = entries.filter(pa.compute.is_null(entries["term"])).sort_by("source")
    base = heads["share"].to_numpy()
    entries = entries.filter(pa.compute.is_valid(entries["term"]))
    if not len(entries):
        return
    group = pa.compute.index_in(entries["source"], heads["source"].combine_chunks()).to_numpy().astype(np.int64)
    term = entries["term"].combine_chunks().dictionary_encode()
    terms, term, share = len(term.dictionary), term.indices.to_numpy(), entries["share"].to_numpy()
    by_term = np.lexsort((group, term))
    peers, shares = group[by_term], share[by_term]
    begins = np.searchsorted(term[by_term], np.arange(terms + 1))
    by_group = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[by_group], np.arange(len(base) + 1))
    for one in range(len(base)):
        own = by_group[bounds[one] : bounds[one + 1]]
        mine = np.sort(share[own])
        sums, below = np.concatenate(([0], np.cumsum(mine))), np.searchsorted(mine, base)
        # own shares against each peer's baseline, beyond what the two baselines differ by
        apart = np.abs(base - base[one])
        slots = base * below - sums[below] + (sums[-1] - sums[below]) - base * (len(mine) - below) - apart * len(mine)
        lengths = begins[term[own] + 1] - begins[term[own]]
        at = np.repeat(begins[term[own]] - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
        at, this = at[peers[at] > one], np.repeat(share[own], lengths)[peers[at] > one]
        peer, other = peers[at], shares[at]
        both = np.abs(this - other) - np.abs(this - base[peer]) - np.abs(base[one] - other) + apart[peer]
        # sums stay far below 2**53, where doubles are exact
        slots = slots + np.bincount(peer, both, len(base)).astype(np.int64)
        slots[one + 1 :] += apart[one + 1 :] * terms
        yield one, slots


def _distance_rows(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = pa.Table.from_batches(batches)
    sources = entries.filter(pa.compute.is_null(entries["term"]))["source"].combine_chunks().sort()
    for one, slots in _distances(entries):
        others = np.delete(np.arange(len(slots)), one)
        columns = [pa.array([name] * len(others), pa.string()) for name in (key[0].as_py(), sources[one].as_py())]
        yield pa.RecordBatch.from_arrays([*columns, sources.take(pa.array(others)), pa.array(slots[others])], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each one off.

    Terms are runs of letters, A-Z in lower case; a language keeps those in at least ``min_docs`` of its documents.
    A term's share is its uses plus ``smoothing`` over those of all kept terms, in billionths.  Rows of part ``pair``
    give the distance from each other source, all ranks; rows of part ``term`` give the ``top_terms`` terms that a
    source uses most beyond its language.  Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    NULL texts, languages and sources count as empty strings.  A source whose texts have no kept term keeps its
    baselines; where a language keeps no term, all distances are 0.  Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), "text")
    uses = _term_counts(docs)
    kept = uses.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    kept = stored(kept.filter(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    counts = stored(uses.join(kept.select("lang", "term"), ["lang", "term"]).groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    entries = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("entries"))
    groups = docs.select("lang", "source").distinct().join(entries, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    lang = W.partitionBy("lang")
    held = F.greatest(F.lit(INDEX_ENTRIES), F.least(F.pow(F.count("*").over(lang), 2), F.lit(MOST_ENTRIES)))
    shards = (F.sum("entries").over(lang) / held).cast("long") + 1
    groups = stored(groups.withColumn("shards", shards), "source-groups")

    shares = counts.join(groups.drop("entries"), ["lang", "source"])
    shares = shares.withColumn("share", _share("n", "total", "terms", smoothing))
    index = shares.select("lang", F.pmod(F.xxhash64("term"), "shards").alias("shard"), "source", "term", "share")
    based = groups.filter("terms > 0").withColumn("share", _share(F.lit(0), "total", "terms", smoothing))
    heads = based.select("lang", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "source", F.lit(None).cast("string").alias("term"), "share")
    halves = index.unionByName(heads).groupBy("lang", "shard").applyInArrow(_distance_rows, "lang string, source string, item string, value long")

    # the two halves of a distance meet under the lesser name
    ends = F.least("source", "item").alias("one"), F.greatest("source", "item").alias("other")
    apart = halves.groupBy("lang", *ends).agg(F.sum("value").alias("value"))
    none = groups.filter("terms = 0").select("lang", "source")
    none = none.join(none.select("lang", F.col("source").alias("other")), "lang").filter("source < other").select("lang", F.col("source").alias("one"), "other", F.lit(0).cast("long").alias("value"))
    both = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    pairs = apart.unionByName(none).select("lang", F.inline(both), "value")
    ranked = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank"))

    usual = _share("lang_n", "lang_total", "terms", smoothing)
    terms = shares.join(kept, ["lang", "term"]).withColumn("value", F.col("share") - usual).filter("value > 0").withColumnRenamed("term", "item")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", ranked.alias("rank")).filter(F.col("rank") <= top_terms)
    return pairs.unionByName(terms)
