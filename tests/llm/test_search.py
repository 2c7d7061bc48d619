"""Spelling variants, nearest vectors and phrases against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliogrid.llm import neighbours, phrases, variants
from heliogrid.llm.cells import meet
from heliogrid.llm.fm_index import LEFT, RIGHT, TwoWayIndex, stable_order

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_rows_with_equal_keys_meet_once(spark):
    held = spark.range(300).select(F.col("id").alias("h"), F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("k"))
    sought = spark.range(250).select(F.col("id").alias("s"), F.when(F.col("id") < 90, 0).otherwise(F.col("id")).alias("k"))
    left, right = meet(held, sought, ["k"], ("h", "s"), 20)
    met = left.join(right.withColumnRenamed("k", "k2"), "cell").where("k = k2").select("h", "s")
    expected = held.join(sought, "k").select("h", "s")
    assert met.exceptAll(expected).isEmpty() and met.count() == expected.count()
    assert left.groupBy("cell").count().agg(F.max("count")).first()[0] < 80


def test_index_extends_to_both_sides():
    rng = np.random.default_rng(1)
    text = np.append(0, rng.integers(0, 4, 400))
    index = TwoWayIndex(text, 3)
    ring = [*text, *text[:4]]
    found = index.symbols(np.arange(4))
    patterns = [(k,) for k in range(4)]
    for side in (LEFT, RIGHT, RIGHT):
        origin, new, found = index.extensions(side, found)
        patterns = [((int(c), *patterns[o]) if side == LEFT else (*patterns[o], int(c))) for o, c in zip(origin, new, strict=True)]
        size = len(patterns[0])
        counts = Counter(tuple(map(int, ring[k : k + size])) for k in range(len(text)))
        assert dict(zip(patterns, found.sizes, strict=True)) == counts


def near_pairs(words):
    """Words one edit apart, by leaving out each letter in turn."""
    changed, near = defaultdict(set), defaultdict(set)
    for w in words:
        for k in range(len(w)):
            changed[k, w[:k] + w[k + 1 :]].add(w)
            if w[:k] + w[k + 1 :] in words:
                near[w].add(w[:k] + w[k + 1 :])
                near[w[:k] + w[k + 1 :]].add(w)
    for group in changed.values():
        for w in group:
            near[w] |= group - {w}
    return near


@pytest.mark.parametrize("cell_words", [60, 20_000])
def test_near_words_match_brute_force(spark, monkeypatch, cell_words):
    # with small cells, words that share their first half are dealt out over many tasks
    monkeypatch.setattr(variants, "CELL_WORDS", cell_words)
    rng = random.Random(2)
    words = {"aaa" + "".join(rng.choices("abé", k=rng.randint(4, 6))) for _ in range(500)} | {"aaaaaaa", "aaaaaaaa", "ÿbbbbbb"}
    counts = {w: rng.choice([2, 3, 30, 400]) for w in words}
    rows = {r["word"]: r for r in variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    near, forms = near_pairs(words), {}
    for w, n in counts.items():
        best = min(((-counts[v], v) for v in near[w]), default=(0, None))
        forms[w] = best[1] if -best[0] >= 10 * n else None
        assert (rows[w]["n_near"], rows[w]["form"]) == (len(near[w]), forms[w])
        assert rows[w]["form_n"] == (-best[0] if forms[w] else None)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert rows[w]["root"] == root


def test_long_words_are_counted(spark):
    texts = ["Straßen-STRASSEN strassen", "Élégance élégance Élégance", "short words", None, "", "Élégance strassen " * 40, "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit("x"))
    expected = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            code = zlib.crc32(f"{k}:{word}".encode())
            if code % 31 == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            expected[word] += len(word) >= 7
    assert {r["word"]: r["n"] for r in variants.count_words(docs).collect()} == {w: n for w, n in expected.items() if n > 1}
    assert variants.group_variants(variants.count_words(docs.limit(0))).count() == 0


VECTORS = "vec_id long, embedding array<float>"


def test_nearest_vectors_match_a_full_search(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[1000:1400] = vectors[1000]  # equal vectors, ranked by id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None, *[1.0] * 23]), (5200, [])]
    table = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit("x"))
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 50))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, got in found.items():
        alike = unit @ unit[q]
        alike[q] = -2
        hits += len({v for v, _ in got} & set(np.lexsort((np.arange(3000), -alike.round(12)))[:5]))
        assert [s for _, s in got] == pytest.approx([alike[v] for v, _ in got], abs=1e-12)
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and len(got) == 5
    assert hits >= 0.95 * 5 * len(found)
    assert [v for v, _ in found[1200]] == [1000, 1001, 1002, 1003, 1004]


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [-3.0, 0.1]), (3, [1.0])], VECTORS)
    got = neighbours.nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2]
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


@pytest.mark.parametrize("largest", [3, 1 << 40, (1 << 63) - 1])
def test_equal_numbers_keep_their_order(largest):
    values = np.random.default_rng(1).integers(0, 4, 5000) * (largest // 3)
    assert (stable_order(values) == np.argsort(values, kind="stable")).all()
    assert len(stable_order(values[:0])) == 0


def plain_collocations(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = []
        for p, a in count.items():
            longer = max((n for q, n in count.items() if len(q) == 3 and p in (q[:2], q[1:]) and n >= 10), default=0)
            if len(p) > 1 and a >= 10 and 100 * longer < 50 * a:
                score, cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, k, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [2_000, 8 << 20])
def test_collocations_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    rng = random.Random(5)
    words = ["New", "york", "ÉTÉ", "a", "b", "c", "d\x00", "-", "🎉"]
    rows = []
    for k in range(120):
        parts = rng.choices(words, k=60)
        for _ in range(6):
            parts.insert(rng.randrange(60), rng.choice(["new york city", "out of order.", "a\tb,", "x\r\ny", "  "]))
        rows.append((rng.choice(["en", "de", None]), " ".join(parts)))
    rows += [("en", None), ("fr", ""), ("en", "a " * 5000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("x"))
    assert sorted(map(tuple, phrases.collocations(docs, top=50).collect())) == plain_collocations(rows, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    n = 3_000_000_000_001
    parts = spark.createDataFrame([("x", "a", n + 7), ("x", "b", n + 9)], "lang string, phrase string, n long")
    pair = spark.createDataFrame([("x", "a b", n)], "lang string, phrase string, n long")
    assert phrases.weakest_cuts(pair, parts, 3).first()["score"] == 10**6 * n * n // ((n + 7) * (n + 9))
