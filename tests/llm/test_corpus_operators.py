"""Corpus operators against brute force and held-out rows, on small tables made up for the tests.

The odd rows hold NULLs, empty and long texts, repeated rows and columns named like the operators' own.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from irradiant.llm import context_mixing, decontaminate, language, line_dedup, mixing, nearest, quality, secret_scan, simhash, toxicity
from irradiant.llm.samples import labelled_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, fingerprint string, doc string"
WORDS = {
    "en": "the of and with river stone house light water under between winter window garden morning".split(),
    "de": "der und mit fluss stein haus licht wasser unter zwischen winter fenster garten morgen schnee".split(),
}


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    words = [rng.choice(WORDS[lang]) + rng.choice(["", "s", "en", "ly", "er"]) for _ in range(n)]
    return "".join(w + ("\n" if i % 12 == 11 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [(prose(rng, rng.randint(5, 120), lang), lang) for lang in ("en", "de") for _ in range(60)]
    passage = prose(rng, 70)
    texts += [(f"{prose(rng, 30)}\n{passage}\n{prose(rng, 30)}", "en") for _ in range(4)]
    texts += [(texts[0][0], "en"), (texts[1][0] + " more", "en"), ("", None), ("   \n\n", None), ("123 !!", "en"), ("one", "de"), (None, None), (None, "en")]
    texts += [(prose(rng, 30_000), "en")]
    out = [(i, t, lang, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y", "z") for i, (t, lang) in enumerate(texts)]
    return out + [out[5], out[5], (None, texts[7][0], "en", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups_match_brute_force(docs, rows, nothing):
    def expected(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        if not words:
            return 0
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs, 3, 2).collect()
    prints = {r[0]: expected(r[1]) for r in rows}
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in found) == Counter((r[0], prints[r[0]]) for r in rows)
    group = {p: p for p in prints.values()}
    for _ in group:
        for a, b in itertools.combinations(group, 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    least = {g: min(i for i, p in prints.items() if i is not None and group[p] == g) for g in set(group.values())}
    assert all(r.component_id == least[group[r.fingerprint % 2**64]] for r in found)
    kept = simhash.without_near_duplicates(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(least.values())
    assert simhash.near_duplicates(nothing, 3, 2).count() == 0


def test_texts_that_share_a_key_are_judged_apart(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 40) for _ in range(3))
    table = spark.createDataFrame([(5, a), (7, a), (3, b), (5, b), (5, c), (5, c)], "doc_id long, text string")
    kept = simhash.without_near_duplicates(table, 3, 2).collect()
    assert sorted(map(tuple, kept)) == sorted([(5, a), (3, b), (5, c)])


def test_tree_links_equal_brute_force():
    rng = np.random.default_rng(1)
    points = {int(b) ^ sum(1 << int(k) for k in set(rng.integers(0, 64, rng.integers(0, 5)))) for b in rng.integers(0, 2**63, 5) for _ in range(150)}
    points = np.unique(np.array(sorted(points), np.uint64))
    near, labels = np.bitwise_count(points[:, None] ^ points) <= 2, np.arange(len(points))
    while True:
        after = np.where(near, labels, len(points)).min(axis=1)
        if (after == labels).all():
            break
        labels = after
    parents = simhash.tree_links(points, 2)
    assert len(set(zip(parents, labels, strict=True))) == len(set(parents)) == len(set(labels))


def test_contamination_matches_brute_force(spark, docs, rows, nothing):
    text = {r[0]: r[1] for r in rows}
    part = text[60].split()
    items = [(1, text[0][:200]), (2, " ".join(part[3:7])), (3, "THE"), (4, None), (5, "?!"), (6, text[120]), (6, text[120]), (None, "winter")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, own in items:
        words = split(own)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    expected = Counter()
    for r in rows:
        words, hit, names = split(r[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= {str(n) for n in found if n is not None}
        expected[r[0], len(words), len(hit), tuple(sorted(names))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(docs, table, 10).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    kept = decontaminate.without_contaminated(docs, table, 10)
    assert kept.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit) and kept.columns == docs.columns
    assert decontaminate.contamination(docs, table.limit(0), 10).filter("n_hit > 0").count() == 0
    assert decontaminate.contamination(nothing, table, 10).count() == 0


def test_repeated_passages_stay_once(docs, rows, nothing):
    found = {r.doc_id: r for r in line_dedup.without_repeated_passages(docs, 40, removed="score").collect()}
    passage = rows[120][1].split("\n")[3:7]
    holders = [i for i in range(120, 124) if "\n".join(passage) in found[i].text]
    assert holders == [120]
    assert found[120].text == rows[120][1] and found[121].score > 60
    lines = rows[121][1].split("\n")
    assert found[121].text.split("\n") == lines[:3] + lines[9:]
    assert found[124].text == "" or len(rows[124][1].split()) < 40
    assert found[130].text is None and found[3].text == rows[3][1]
    assert line_dedup.without_repeated_passages(docs, 40).count() == len(rows)
    assert line_dedup.without_repeated_passages(nothing, 40).count() == 0


def test_blank_lines_do_not_break_a_repeated_passage(spark):
    rng = random.Random(21)
    paragraphs = [" ".join(prose(rng, 30).split()) for _ in range(3)]
    own = [" ".join(prose(rng, 20).split()) for _ in range(4)]
    first, later = "\n\n".join([own[0], *paragraphs, own[1]]), "\n\n".join([own[2], *paragraphs, own[3]])
    table = spark.createDataFrame([(1, first), (2, later)], "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.without_repeated_passages(table, 40, removed="words").collect()}
    assert (found[1].text, found[1].words) == (first, 0)
    assert (found[2].text, found[2].words) == (f"{own[2]}\n\n\n{own[3]}", 90)


def test_passages_of_short_lines_go_whatever_surrounds_them(spark):
    rng = random.Random(22)
    line = lambda: " ".join(f"{rng.choice(WORDS['en'])}{rng.randrange(10**6)}" for _ in range(6))
    table, kept = [], {}
    for i in range(0, 60, 2):
        passage, own = [line() for _ in range(9)], [line() for _ in range(8)]
        table += [(i, "\n".join(own[:2] + passage + own[2:4])), (i + 1, "\n".join(own[4:6] + passage + own[6:]))]
        kept |= {i: table[-2][1], i + 1: "\n".join(own[4:])}
    found = line_dedup.without_repeated_passages(spark.createDataFrame(table, "doc_id long, text string"), 40)
    assert {r.doc_id: r.text for r in found.collect()} == kept


def test_repeated_passages_match_brute_force(spark):
    """Every stretch of lines with enough words goes if it has an earlier place that it does not overlap."""
    rng = random.Random(31)
    pool = [" ".join(rng.choice(WORDS["en"]) + str(i) for _ in range(rng.choice([1, 2, 4, 7, 15]))) for i in range(40)]
    texts = []
    for _ in range(60):
        start, lines = rng.randrange(30), rng.choices([*pool, "", " "], k=rng.randint(0, 6))
        lines += pool[start : start + rng.randint(2, 10)] + rng.choices(pool, k=rng.randint(0, 4))
        texts.append("\n".join(lines))
    texts += ["\n".join([pool[3]] * 60), texts[5], ""]

    first: dict[tuple, tuple] = {}
    expected = {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        full = [n for n, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                passage = tuple(lines[n] for n in full[a:b])
                if sum(len(line.split()) for line in passage) >= 20:
                    doc, stop = first.setdefault(passage, (i, b))
                    if doc != i or stop <= a:
                        gone.update(range(full[a], full[b - 1] + 1))
        # blank lines between removed ones go as well
        for a, b in itertools.pairwise(full):
            if a in gone and b in gone:
                gone.update(range(a, b))
        expected[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone), sum(len(lines[n].split()) for n in gone)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.words) for r in line_dedup.without_repeated_passages(table, 20, removed="words").collect()}
    assert found == expected
    assert sum(words for _, words in expected.values()) > 500


def test_lines_that_repeat_apart_are_no_passage(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(25)) for name in "ab")
    table = spark.createDataFrame([(1, a), (2, b), (3, f"{a}\n{b}"), (4, f"{a}\n{b}")], "doc_id long, text string")
    found = line_dedup.without_repeated_passages(table, 40)
    assert {r.doc_id: r.text for r in found.collect()} == {1: a, 2: b, 3: f"{a}\n{b}", 4: ""}


def test_mix_keeps_every_source_within_a_block(docs, rows, nothing):
    units, blocks = {"a": 7, "b": 2, "c": 1}, {"a": 90, "b": 33, "c": 10}
    slots = sorted(
        (p.slot + (b - p.block) // len(p.offsets) * p.total + p.offsets[(b - p.block) % len(p.offsets)], p.source)
        for p in mixing.schedule(units, blocks) for b in range(p.block, p.until)
    )
    assert [s for s, _ in slots] == list(range(133))
    placed = Counter()
    for slot, source in slots:
        placed[source] += 1
        if all(placed[s] < blocks[s] for s in blocks):
            assert all(abs(placed[s] - units[s] * (slot + 1) / 10) < 1 for s in units)
    mixed = mixing.mix_sources(docs, block=4).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)
    assert len({r.mix_position for r in mixed}) == len(rows)
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_keeps_the_weights_of_many_sources(spark):
    units = {f"site{i}": 1 + i % 3 for i in range(250)}
    table = spark.createDataFrame([(1000 * i + j, "", s) for i, (s, n) in enumerate(units.items()) for j in range(6 * n)], "doc_id long, text string, source string")
    total = sum(units.values())
    mixed, placed = mixing.mix_sources(table, units, block=1).orderBy("mix_position").collect(), Counter()
    assert [r.mix_slot for r in mixed] == list(range(6 * total))
    for r in mixed:
        placed[r.source] += 1
        assert all(abs(placed[s] - n * (r.mix_slot + 1) / total) < 2 for s, n in units.items())
    # by default the weights are square roots of the sizes
    placed = Counter(r.source for r in mixing.mix_sources(table, block=1).filter(F.col("mix_slot") < total).collect())
    roots = sum(n**0.5 for n in units.values())
    assert all(abs(placed[s] - total * n**0.5 / roots) < 2 for s, n in units.items())


def test_mix_leaves_columns_named_like_its_own_alone(spark):
    names = ["_part", "_row", "_group", "_source", "_before", "_slot", "_doc", "_at", "_order", "_position"]
    rows = [(i, f"text {i}", f"s{i % 3}", *(f"{n}{i}" for n in names)) for i in range(50)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mix_sources(table, block=4)
    assert mixed.columns == [*table.columns, "mix_slot", "mix_position"]
    assert sorted(tuple(r)[:-2] for r in mixed.collect()) == rows


def test_secrets_in_every_layer(docs, rows):
    secret = "token: abcdefgh1234"  # made up
    packed = base64.b64encode(zlib.compress(secret.encode())).decode()
    layers = [quote(secret, safe=""), base64.b64encode(secret.encode()).decode(), packed, base64.b64encode(packed.encode()).decode(), quote(packed, safe="")]
    layers.append("".join(f"\\u{ord(c):04x}" for c in secret))
    for layer in layers:
        assert secret_scan.secrets_in(f"é {layer} z") == [(2, "assign", 2 + len(layer), True)]
    twice = secret_scan.secrets_in(f"{layers[1]} {layers[1]}")
    assert [s for s, *_ in twice] == [0, len(layers[1]) + 1]  # each occurrence counts
    plain = 'é passwd = "short" API_KEY=ABCDEFGH AKIA' + "B" * 12 + " " + "0f" * 16 + " token: secret: abcdefgh"
    assert [(k, plain[s:e]) for s, k, e, _ in secret_scan.secrets_in(plain)] == [("assign", "API_KEY=ABCDEFGH"), ("access", "AKIA" + "B" * 12), ("hex", "0f" * 16)]
    assert secret_scan.secrets_in(None) == [] and secret_scan.scan(docs).count() == len(rows)
    # "x?" also starts some compressed data, and layers may be compressed twice
    query, again = quote(f"x?{secret}", safe=""), base64.b64encode(gzip.compress(zlib.compress(secret.encode()))).decode()
    assert [len(secret_scan.secrets_in(part)) for part in (query, again)] == [1, 1]
    # runs without spaces take linear time
    assert secret_scan.secrets_in("x" * 1_000_000 + "%" + "y" * 1_000_000 + "\\") == []


def test_secrets_in_layers_that_are_not_all_text():
    secret = "password=abcdefgh12"  # made up, as is the data around it
    noise = bytes(range(128, 256)) * 3
    wrapped = [secret.encode("utf-16"), secret.encode("utf-16-be"), noise + secret.encode() + noise, noise + b"\0" + secret.encode("utf-16-le") + noise]
    parts = ["name=Jos%E9&password%3Dabcdefgh12", *(base64.b64encode(w).decode() for w in wrapped), base64.b64encode(zlib.compress(wrapped[0])).decode()]
    for part in parts:
        assert secret_scan.secrets_in(f"a {part} z") == [(2, "assign", 2 + len(part), True)]


def test_every_secret_of_a_part_is_found():
    one, two = b"password=abcdefgh12\n", b"password=ijklmnop34\n"  # made up
    raw = zlib.compressobj(wbits=-15)
    bare = raw.compress(b"%s and %s" % (one, two)) + raw.flush()
    packed = [b"%s and %s" % (one, two), gzip.compress(one) + gzip.compress(two), bz2.compress(one) + bz2.compress(two), bare, gzip.compress(bz2.compress(one) + bz2.compress(two))]
    for data in packed:
        part = base64.b64encode(data).decode()
        assert secret_scan.secrets_in(f"a {part} z") == [(2, "assign", 2 + len(part), True)] * 2


def test_large_parts_are_searched_in_little_memory():
    unpacker, line = zlib.compressobj(9), b"nothing to see here\n" * 50_000
    data = b"".join(unpacker.compress(line) for _ in range(100)) + unpacker.compress(b"token: abcdefgh1234") + unpacker.flush()  # made up
    part = base64.b64encode(data).decode()
    tracemalloc.start()
    try:
        assert secret_scan.secrets_in(part) == [(0, "assign", len(part), True)]
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_secrets_in_wrapped_base64():
    rng = random.Random(5)
    secret = "password=abcdefgh12"  # made up
    fill = lambda n: "".join(rng.choices("klmn ,.", k=n))
    # a secret across the first line's end, and one far behind the first line of compressed data
    for data in (f"{fill(40)} {secret} {fill(200)}".encode(), zlib.compress(f"{fill(400)} {secret} {fill(200)}".encode())):
        for width, end in itertools.product((64, 76), ("\n", "\r\n")):
            code = base64.b64encode(data).decode()
            block = end.join(code[i : i + width] for i in range(0, len(code), width))
            text = f"Made up:{end}{end}{block}{end}{end}and so on"
            start = text.index(block)
            assert (start, "assign", start + len(block), True) in secret_scan.secrets_in(text)
    # lines that are encoded one by one keep their own places
    lines = [base64.b64encode(f"token: abcdefgh{i}".encode()).decode() for i in range(3)]
    assert [s for s, *_ in secret_scan.secrets_in("\n".join(lines))] == [0, 25, 50]


def test_classifiers_on_held_out_rows(spark, docs):
    rng = random.Random(9)
    made = []
    for i in range(400):
        lang, bad, rude = rng.choice(["en", "de"]), rng.random() < 0.3, rng.random() < 0.3
        words = prose(rng, 60, lang).split(" ")
        if rude:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "dunderhead")  # a made-up insult
        text = " ".join(words)
        made.append((i, text.upper().replace(" ", "!! ") if bad else text, lang, int(not bad), int(rude)))
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, quality int, toxic int")
    train = table.filter("doc_id < 250")

    def right(found, column, label):
        return found.join(table, "doc_id").filter("doc_id >= 250").agg(F.avg((F.col(column) == F.col(label)).cast("int"))).first()[0]

    good = quality.train_classifier(labelled_sample(table, train, "quality", 200), [0, 1])
    assert right(quality.classify(table, good, 1).withColumn("guess", (F.col("score") >= 0.5).cast("int")), "guess", "quality") > 0.95
    field = toxicity.train_field(labelled_sample(table, train, "toxic", 200))
    scores = toxicity.toxic_scores(table, field)
    assert right(scores.withColumn("guess", (F.col("score") >= 0.5).cast("int")), "guess", "toxic") > 0.95
    row = scores.join(table, "doc_id").filter("toxic = 1 and doc_id >= 250 and quality = 1").first()
    assert {row.text[s.start : s.end] for s in row.spans} == {"dunderhead"}
    filters = language.train_filters(labelled_sample(table, train, "lang", 200))
    assert right(language.identify(table, filters), "lang_pred", "lang") > 0.97
    odd = {r.doc_id: r for r in language.identify(docs, filters).collect()}
    assert odd[126].lang_pred == odd[128].lang_pred == odd[130].lang_pred == "und"
    for found in (quality.classify(docs, good, 1), toxicity.toxic_scores(docs, field)):
        assert found.filter("score between 0 and 1").count() == docs.count()
    empty = labelled_sample(table, train.limit(0), "quality", 200)
    assert quality.classify(docs, quality.train_classifier(empty, [0, 1]), 1).filter("score = 0.5").count() == docs.count()
    assert toxicity.without_toxic(docs, toxicity.train_field(empty)).count() == docs.count()


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(12)
    rows = []
    for i in range(130):  # made-up languages of 30 words each
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)]
        rows += [(10 * i + j, " ".join(rng.choices(words, k=60)), f"l{i:03}") for j in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.train_filters(labelled_sample(table, table.filter("doc_id % 10 < 3"), "lang", 10))
    found = language.identify(table, filters).join(table, "doc_id").filter("doc_id % 10 = 3")
    assert found.filter("lang_pred = lang").count() == 130


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    import pyarrow as pa

    tokens = toxicity.tokens_of(toxicity.Texts(pa.array(["a b c d", "e f\ng"])))
    field = toxicity.ChainField(rng.normal(size=toxicity.BUCKETS).astype(np.float32), -0.3, rng.normal(size=(2, 2)))
    emission, marginals = field.emissions(tokens), field.marginals(tokens)
    for chain in set(tokens.chain):
        own = np.flatnonzero(tokens.chain == chain)
        total = np.zeros(len(own) + 1)
        for labels in itertools.product((0, 1), repeat=len(own)):
            weight = np.exp(sum(emission[i] for i, y in zip(own, labels, strict=True) if y) + sum(field.change[a, b] for a, b in itertools.pairwise(labels)))
            total += weight * np.array([*labels, 1])
        assert np.allclose(total[:-1] / total[-1], marginals[own], atol=1e-4)


def test_text_scores(docs, rows, nothing):
    model = context_mixing.train_language_model(docs.filter("doc_id % 2 = 0"))
    words, ends = Counter(), 0
    for r in rows:
        if r[0] is not None and r[0] % 2 == 0:
            words.update((r[1] or "").encode().lower().split())
            ends += 1
    words[None] = ends
    space = sum(words.values()) + len(words) + 1
    expected = {r[0]: sum(np.log10((words[w] + 1) / space) for w in [*(r[1] or "").encode().lower().split(), None]) for r in rows}
    found = context_mixing.text_scores(docs, model).collect()
    assert len(found) == len(rows) and model.tokens == sum(words.values())
    assert all(abs(r.base_score - expected[r.doc_id]) < 1e-6 * (1 - expected[r.doc_id]) for r in found)
    assert all(r.score < 0 for r in found)
    odd = [r for r in found if r.doc_id is not None and r.doc_id % 2 and r.n_tokens > 40]
    # words are drawn independently here, so their frequencies are nearly the best model, and they leave out white space
    assert sum(r.score for r in odd) > 1.05 * sum(r.base_score for r in odd)
    assert context_mixing.text_scores(nothing, context_mixing.train_language_model(nothing)).count() == 0


def test_next_byte_probabilities_add_up_to_one():
    import pyarrow as pa

    sample = [context_mixing.Texts(pa.array(["the cat sat on the mat"]))]
    paths = context_mixing.huffman_paths(np.bincount(sample[0].data, minlength=256))
    counter = context_mixing.Counter(paths)
    counter.add(sample[0])
    mixer = context_mixing.fit_mixer(paths, context_mixing.log_odds_table(counter.finish()), sample)
    _, contexts, _ = context_mixing.contexts(sample[0])
    costs = mixer.costs(np.arange(256, dtype=np.uint8), np.repeat(contexts[:, 5:6], 256, axis=1))
    assert abs(np.exp(-costs).sum() - 1) < 1e-3


def test_language_model_learns_from_every_text(spark):
    import pyarrow as pa

    rng = np.random.default_rng(11)
    table = [" ".join(rng.choice(["sun", "rain", "wind", "cloud", "Frost"], 12)) for _ in range(700)] + ["quartz jazz " * 6000, "", None]
    model = context_mixing.train_language_model(spark.createDataFrame([(t,) for t in table], "text string").repartition(5))
    texts = context_mixing.Texts(pa.array(table))
    data, *_ = context_mixing.contexts(texts)
    paths = context_mixing.huffman_paths(np.bincount(data, minlength=256))
    assert (model.mixer.paths[0] == paths[0]).all()
    counter = context_mixing.Counter(paths)
    counter.add(texts)
    counts = counter.finish()
    ranges, means = context_mixing.odds_ranges(context_mixing.odds_without_own(counts))
    situations = context_mixing.SituationCounter(paths, ranges)
    situations.add(texts)
    assert situations.finish().sum() == paths[0][data].sum()
    whole = context_mixing.fit_situations(paths, context_mixing.log_odds_table(counts), means, situations.counts)
    assert np.allclose(model.mixer.weights, whole.weights) and np.allclose(model.mixer.refined, whole.refined)


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    table = [(i, [float(x) for x in rng.normal(size=8)], "c") for i in range(700)]
    table += [(700 + i, table[0][1], "c") for i in range(20)] + [table[3], (800, None, "c"), (801, [0.0] * 8, "c"), (802, [float("nan")] * 8, "c"), (803, [1.0], "c"), (None, table[1][1], "c")]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, score string")
    usable = {i: np.array(np.array(v, np.float32), float) for i, v, _ in table if i is not None and i < 800}
    found = {}
    for r in nearest.nearest_neighbours(df, every=50, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 720, 50):
        away = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)
        assert found[query] == [i for _, i in away[:10]]
    assert nearest.nearest_neighbours(df.limit(0), every=50).count() == 0


def test_repeated_rows_do_not_displace_neighbours(spark):
    table = [(i, [float(i), 1.0]) for i in range(40)] + [(1, [1.0, 1.0])] * 30 + [(2, [9.0, 9.0]), (2, [0.0, 0.0])]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(df, every=100, k=10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, float(i)) for i in range(1, 11)]


def test_curve_steps_to_a_neighbouring_cell():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = cells[np.argsort(nearest.hilbert_positions(cells, 3))]
    assert (abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_pipeline_runs_through(spark, sf0001):
    import corpus_pipeline

    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    after = corpus_pipeline.run(spark, sf0001)
    assert set(before.columns) <= set(after.columns)
    assert 0.5 * before.count() < after.count() <= before.count()
    assert after.select("doc_id").distinct().count() == after.count()
    assert {"mix_position", "mix_slot"} <= set(after.columns)
