"""Packing, source divergence and run detection against brute force, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from irradiant.llm import packing, periodic_runs, queries, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, start long, term string, runs string"
ODD = ["", None, "  \n\t ", "one", "a b a b a b a b", "nul\x00byte \x00 <|endoftext|> <|ENDOFTEXT|>", "é É don't 12345 ...  wide", "word " * 9000, "x" * 40_000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(150)] + ODD
    found = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "ä", None]), 1, "x", "y") for i, t in enumerate(texts)]
    return found + [found[3], found[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_give_back_every_document(docs, rows, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    pieces = packing.pack(docs, tokenizer_path(name), 2048).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == 2048 or ends[-1].bit_count() == 1
    for (doc_id, text, *_), copies in Counter(rows).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(documents[doc_id], key=lambda part: part[0])
        assert {part[2] for part in parts} == {len(ids)}
        expected = Counter(i for i in enumerate(ids) for _ in range(copies))
        assert Counter((start + i, v) for start, part, _ in parts for i, v in enumerate(part)) == expected


def test_sequences_cost_about_the_same():
    rng = np.random.default_rng(1)
    pieces = packing.balanced(np.concatenate([rng.integers(1, 300, 4000), rng.integers(1500, 9000, 60)]), 2048, hidden=64)
    cost = np.bincount(pieces[:, 3], pieces[:, 2] + pieces[:, 2] ** 2 / (6 * 64))
    mixed = np.setdiff1d(np.flatnonzero(np.bincount(pieces[:, 3], pieces[:, 2]) == 2048), pieces[pieces[:, 2] == 2048, 3])
    short = [s for s in mixed if pieces[pieces[:, 3] == s, 2].max() < 300]
    assert cost[short].max() < 1.1 * cost[short].min()


def test_divergence_matches_sql(docs, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "INDEX_ENTRIES", 40)
    monkeypatch.setattr(source_divergence, "MOST_ENTRIES", 40)
    con = duckdb.connect()
    documents = docs.toPandas()
    con.register("documents", documents)
    expected = con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    found = source_divergence.divergence(docs)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {r[2] for r in expected} == {"pair", "term"}


def test_no_kept_term_leaves_all_distances_zero(spark, docs):
    found = source_divergence.divergence(docs, min_docs=10_000).collect()
    assert found and all(r.part == "pair" and r.value == 0 for r in found)
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    """Runs of at least 6 words and 4 periods, from every period and place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 7)), max_size=8))
def test_runs_are_those_found_by_hand(parts):
    words = [w for period, times in parts for w in period * times]
    found = periodic_runs.runs_of(np.array([*words, -1]), 6, 4)
    assert [tuple(r) for r in found.tolist()] == runs_by_hand(words)


def test_runs_of_documents(spark, docs, rows):
    found = periodic_runs.find_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    by_id = {r.doc_id: r for r in found.collect()}
    assert len(by_id) == len(set(rows)) and found.count() == len(rows)
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_hand(words) if len(words) < 1000 else [(0, 9000, 1)]
        assert [tuple(r) for r in by_id[doc_id].runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert by_id[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_run_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a a b c b c b c b c b"), (2, None)], "doc_id long, text string")
    one, two = queries.periodic_run_report(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 8, 9, 2, 4500)
    assert tuple(two)[:6] == (2, 0, None, None, None, None)


def test_small_tables_through_the_jobs(spark, sf0001, odd):
    for folder in (sf0001, odd):
        many = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
        pieces = queries.pack_sequences(spark, folder)
        assert pieces.filter("start = 0").count() == many
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected = con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
        assert sorted(map(tuple, queries.audit_sources(spark, folder).collect())) == sorted(expected)


def test_quality_labels_beyond_good_and_poor_are_left_out(spark, sf0001, tmp_path):
    documents, labels = (spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")) for name in ("documents", "labels"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    odd = labels.withColumn("quality", F.when(F.col("doc_id") % 7 == 0, 2).otherwise(F.col("quality")).cast("int"))
    odd.write.parquet(str(tmp_path / "labels.parquet"))
    scores = queries.score_quality(spark, str(tmp_path)).collect()
    assert len(scores) == documents.count() and all(0 <= r.score <= 1 for r in scores)
