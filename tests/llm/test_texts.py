"""Operators on texts, on small rows made up for the tests and against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from pyspark.sql import functions as F

from heliogrid.llm import edits, grades, language, mixing, pieces, quality, simhash, suffix_tree, toxicity, urls
from heliogrid.llm.codes import code_filter, pack_codes, unpack_codes, word_codes
from heliogrid.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", " ", "a", "  two  spaces ", "line\n\nline\n", "tab\tand\r\n;\r", "▁ ▁x", "🎉 émoji ﬁ", "\x00nul", "<s>x</s>", "x" * 3000]


def docs_of(spark, texts, source="s", lang="en"):
    rows = [(k, t, lang, source, len(t) if t else None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def corpus(data_root):
    return os.path.join(data_root, "sf0.01")


def test_pieces_match_the_library(spark, model, corpus):
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + [None] + [r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").limit(60).collect()]
    # columns named like the results must not get in the way
    docs = docs_of(spark, texts).withColumn("ids", F.lit("x")).withColumn("n_tokens", F.lit("x"))
    got = {r["doc_id"]: r for r in pieces.token_digests(docs, model).collect()}
    for k, text in enumerate(texts):
        ids = known.encode(text or "", add_bos=True, add_eos=True)
        assert got[k]["n_tokens"] == len(ids)
        assert got[k]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[k]["decoded_sha256"] == hashlib.sha256(known.decode(ids).encode()).hexdigest()
    assert pieces.token_digests(docs.limit(0), model).count() == 0


def test_quality_counts():
    words = [f"w{k}" for k in range(12)]
    text = " ".join(words + ["x"] + words) + "\nrow one\nrow one\n \n \n#$"
    n_words, chars, symbols, lines, repeats = quality.text_counts(text.encode(), len(text))
    assert n_words == 25 + 4 + 1 and symbols == 2 and lines == 1 and repeats == 24
    assert chars == sum(map(len, text.split()))


def test_quality_keeps_clean_and_drops_junk(spark):
    clean = [" ".join(f"{a} {b}{k % 7}" for a, b in combinations("the grass was green again".split(), 2)) for k in range(30)]
    junk = [" ".join(f"{w}$$$%%%" for w in t.split()) for t in clean[:5]]
    docs = docs_of(spark, [*clean, *junk, None, ""]).withColumn("kept", F.lit("x"))
    trusted = docs.where("doc_id < 25").select("doc_id")
    likeness = quality.fit_likeness(docs, trusted)
    kept = {r["doc_id"] for r in quality.quality_verdicts(docs, likeness).where("kept").collect()}
    assert kept == set(range(30))
    rows = quality.keep_good(docs, likeness)
    assert rows.schema == docs.schema and {r["doc_id"] for r in rows.collect()} == kept
    assert quality.quality_verdicts(docs.limit(0), likeness).count() == 0


def test_languages_with_few_trusted_texts_are_kept(spark):
    # made-up words of two languages; only one in ten texts of the second is trusted, all of the first
    def text(k, letters):
        return " ".join("".join(random.Random(60 * k + j).choices(letters, k=3)) for j in range(60))

    first, second = [text(k, "abcdefg") for k in range(60)], [text(k, "nopqrst") for k in range(60)]
    junk = [" ".join("$" + w + "|%" for w in t.split()) for t in (*first[:6], *second[:6])]
    docs = docs_of(spark, [*first, *second, *junk])
    lang = F.when((F.col("doc_id") < 60) | F.col("doc_id").between(120, 125), "one")
    docs = docs.withColumn("lang", lang)  # the second language has no name
    likeness = quality.fit_likeness(docs, docs.where("doc_id < 60 OR doc_id < 120 AND doc_id % 10 = 0").select("doc_id"))
    assert {r["doc_id"] for r in quality.quality_verdicts(docs, likeness).where("kept").collect()} == set(range(120))


def test_all_good_documents_are_trusted(spark):
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.sha1(F.col("id").cast("string")).alias("text"))
    # where every document is good, the trusted texts are the corpus
    likeness = quality.fit_from_labels(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert not likeness.ratios.any()


def test_targets_stop_at_twice_the_source():
    sizes = {"a": 100, "b": 1000, None: 500, "c": 0}
    targets = mixing.source_targets(sizes)
    assert targets["a"] == 200 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1.5 * 1600)
    assert all(targets[s] <= 2 * sizes[s] + 1e-9 for s in sizes)


def test_mix_reaches_targets(spark):
    rows = [(k, "w " * (k % 37), None, None if k % 7 == 0 else f"s{k % 3}", 0) for k in range(3000)] + [(1, None, None, "s1", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("copies", F.lit("x"))
    report = mixing.mix_report(docs)
    by_source = report.join(docs.select("doc_id", "source").distinct(), "doc_id").groupBy("source", "target").agg(
        F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 40 for r in by_source)
    assert report.where("taken > 2 * size").count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.schema == docs.schema
    assert mixed.count() == report.agg(F.sum("copies")).first()[0]
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(spark):
    texts = ["the quick brown fox jumps over the lazy dog " * 9, None, "", "abc", "abc", "zu " * 900]
    rows = sorted(edits.compare_with_edits(docs_of(spark, texts)).collect(), key=lambda r: -r["doc_id"])
    for r, following in zip(rows, [*rows[1:], rows[0]], strict=True):
        text, after = texts[r["doc_id"]] or "", texts[following["doc_id"]] or ""
        expected = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert r["edited_sha256"] == hashlib.sha256(expected.encode()).hexdigest() and r["n_chars"] == len(text)
    assert rows[1]["near_next"] == 1 and rows[1]["fingerprint"] == rows[2]["fingerprint"]
    assert 0.5 < rows[0]["near_edited"] < 0.9 and rows[0]["near_next"] < 0.3
    assert edits.compare_with_edits(docs_of(spark, texts).limit(0)).count() == 0


def test_similar_texts_are_found_once(spark):
    base = " ".join(f"{k * k} steps" for k in range(200))
    found = edits.similar_texts(docs_of(spark, [base, base, base[:-4] + "stop", "something else entirely " * 40])).collect()
    assert [(r["a"], r["b"]) for r in found] == [(0, 2)]


def test_language_of_held_out_texts(spark, model, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    learned = language.fit_languages(docs.where("doc_id % 2 = 0"), model)
    found = language.predict_languages(docs.where("doc_id % 2 = 1"), learned).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.98 * found.count()
    odd = docs_of(spark, [None, "", "123 $$ ½ ² ①", "é"])
    assert [r["lang_pred"] for r in language.predict_languages(odd, learned).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language.keep_known_languages(odd, learned).schema == odd.schema


def test_word_probability_sums_all_segmentations():
    spelled = [b" ", b"a", b"b", b"ab", b" a", b" abcdefgh"]
    p = dict(zip(spelled, [0.1, 0.2, 0.3, 0.15, 0.25, 0.05], strict=True))
    pieces_ = language.Pieces(language.piece_keys(spelled), 9)
    chances = np.array([[*p.values(), 0.0]]).T
    expected = p[b" "] * p[b"a"] * p[b"b"] + p[b" "] * p[b"ab"] + p[b" a"] * p[b"b"]
    got = language.LanguageModel(["x"], pieces_, chances).word_scores()([b"ab", b"abcdefgh"])
    assert got[0, 0] == pytest.approx(math.log(expected))
    assert got[1, 0] == pytest.approx(math.log(p[b" abcdefgh"]))  # pieces of any length take part


def test_no_documents_have_no_copies(spark):
    assert simhash.near_duplicates(docs_of(spark, ["x"]).limit(0)).count() == 0


def test_linked_fingerprints_match_brute_force(spark):
    random = np.random.default_rng(3)
    values = {0}
    for centre in random.integers(-(2**62), 2**62, 40).tolist():
        values.add(centre)
        for _ in range(8):  # steps of one or two bits lead away from the centre
            centre ^= (1 << int(random.integers(0, 62))) ^ (1 << int(random.integers(0, 62)))
            values.add(centre)
    values = sorted(values)
    group = {v: v for v in values}
    for a, b in combinations(values, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
            old, new = group[b], group[a]
            group = {v: new if g == old else g for v, g in group.items()}
    prints = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "doc_id long, fingerprint long")
    least = {g: min(k for k, v in enumerate(values) if group[v] == g) for g in set(group.values())}
    for crowd in (200, 1):  # with 1, every bucket takes the way for crowded ones
        linked = simhash.link_fingerprints(prints.select(F.col("fingerprint").alias("fp")), crowd=crowd)
        parts = {v: v for v in values}
        for r in linked.collect():
            old, new = parts[r["a"]], parts[r["b"]]
            parts = {v: new if g == old else g for v, g in parts.items()}
        assert len(set(parts.values())) == len(least)
    got = {r["fingerprint"]: r["component_id"] for r in simhash.group_copies(prints).collect()}
    assert got == {v: least[group[v]] for v in values}


def test_one_copy_stays(spark):
    docs = docs_of(spark, ["one two three four", "ONE two three four", None, "", "five six seven eight"])
    kept = simhash.keep_one_copy(docs)
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == {0, 2, 4}
    assert simhash.keep_one_copy(docs.limit(0)).count() == 0


def test_toxic_words_decide(spark):
    # "grubnak" and "flozzik" are made-up insults
    plain = [f"the house number {k} stands near a green hill and river {k % 9}" for k in range(2000)]
    texts = [t.replace("green", "grubnak" if k % 4 else "flozzik") if k % 2 else t for k, t in enumerate(plain)]
    texts = [f"w{k % 997} grubnak v{k % 991} flozzik {t}" if k % 2 else t for k, t in enumerate(texts)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).where("doc_id < 1500")
    learned = toxicity.fit_toxicity(docs, labels)
    got = toxicity.score_toxicity(docs_of(spark, [*texts, None, ""]), learned).collect()
    assert all(r["predicted"] == (r["doc_id"] % 2 if r["doc_id"] < 2000 else 0) for r in got)
    assert {r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_rare_words_of_one_class_count():
    words = [b"often", b"seldom", b"once", b"even"]
    counts = np.array([[200.0, 20.0, 1.0, 500.0], [0.0, 0.0, 0.0, 500.0]])
    ratios = toxicity.fit_words(words, counts, np.array([10_000.0, 10_000.0]))
    assert ratios[b"often"] > ratios[b"seldom"] > 2 > ratios[b"once"] > 0
    assert abs(ratios[b"even"]) < 1e-9


def test_base_score_matches_plain_count(spark):
    texts = ["the cat sat", "The cat ran", "a dog ran off", None, ""] * 20 + ["an unknown word"]
    docs = docs_of(spark, texts).withColumn("training", F.col("doc_id") < 100).withColumn("score", F.lit("x"))
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    counts = Counter(w for t in tokens[:100] for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for r in suffix_tree.score_documents(docs).collect():
        row = tokens[r["doc_id"]]
        assert r["train_tokens"] == total and r["n_tokens"] == len(row)
        assert r["n_known"] == sum(counts[w] > 0 for w in row)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in row))


def test_contexts_beat_word_frequency(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("training", F.col("doc_id") % 5 != 0)
    held_out = suffix_tree.score_documents(docs).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_scoring_keeps_one_table(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    folder.mkdir(parents=True, exist_ok=True)
    before = {*folder.iterdir()}
    scored = suffix_tree.score_documents(docs_of(spark, ["a b c", "a b", None] * 100).withColumn("training", F.lit(True)))
    assert len({*folder.iterdir()} - before) == 1
    assert scored.count() == 300


def test_sought_codes_are_the_same_for_any_pieces():
    texts = [b"a b c", b"", b"b c d a", b"a b c"]
    every = np.full(1 << 20, ~np.uint64(0))
    whole = suffix_tree.sought_codes(suffix_tree.words_of_texts(texts), every, every)
    pieces = [p for t in reversed(texts) for p in suffix_tree.words_of_texts([t])]
    assert (suffix_tree.sought_codes(pieces, every, every) == whole).all()
    assert (unpack_codes(pack_codes(whole)) == whole).all()


def test_blocks_get_values_in_the_order_of_their_codes():
    codes = np.array([3, 5, 8, 1 << 63], np.uint64)
    # the first block was read in two pieces
    asked = pa.table({"part": [0, 0, 0], "block": [1, 2, 1], "codes": [pack_codes(codes[:2]), pack_codes(codes[2:]), pack_codes(codes[1:])]})
    entries = pa.table({"code": suffix_tree.signed(codes[[3, 1, 1]]), "n": [7, None, 4], "after": pa.array([None, -0.5, None], pa.float32()),
                        "step": pa.array([None] * 3, pa.float32())})
    answers = suffix_tree.answer(asked, entries)
    for block, sought, n in ((1, codes, [0, 4, 0, 7]), (2, codes[2:], [0, 7])):
        uses, after, step = suffix_tree.answered(sought, answers.filter(pc.field("block") == block))
        found, values = uses.find(sought)
        assert found.tolist() == [k > 0 for k in n] and values.tolist() == [k for k in n if k]
        assert after.find(sought)[1].tolist() == ([-0.5] if block == 1 else []) and not step.find(sought)[0].any()


def test_grades_rise_with_quality(spark):
    kinds = ["$$$ {}%%% &&&", "so so {} text with idle talk", "a fine {} text with a clear thought"]
    texts = [kinds[k % 3].format(f"w{k % 50}") for k in range(300)]
    docs = docs_of(spark, texts)
    ratings = docs.select("doc_id", (F.col("doc_id") % 3).cast("int").alias("grade")).where("doc_id < 200")
    learned = grades.fit_ratings(docs, ratings, 3)
    assert (np.diff(learned.thresholds) > 0).all()
    got = grades.grade_texts(docs_of(spark, [*texts, None]), learned).where("doc_id between 200 and 299").collect()
    assert all(round(r["grade"]) == r["doc_id"] % 3 for r in got)


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://WWW.Example.org/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("https://a.example.org/en/15#t", "a.example.org", "/en/15", "example.org/en/1", "block"),
    ("https://a.example.org/en/25", "a.example.org", "/en/25", "org/", "allow"),
    ("https://shop.com/de/", "shop.com", "/de/", "com/de/", "block"),
    ("https://notcom/fr/", "notcom", "/fr/", None, None),
    ("http://x.org?q=/a", "x.org", "", None, None),
    ("no scheme", "", "", None, None), (None, "", "", None, None),
])
def test_address_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    got = urls.judge_addresses(pages, urls.fit_addresses(urls.labelled_addresses())).first()
    assert (got["host"], got["path"], got["rule"]) == (host, path, rule)
    assert verdict is None or got["verdict"] == verdict


def test_addresses_of_both_kinds():
    weights = urls.fit_addresses(urls.labelled_addresses())
    assert urls.unwanted_probability(b"m.casino-bets.example.net /en/3", weights) > 0.5
    assert urls.unwanted_probability(b"www.orchestra.example.net /en/3", weights) < 0.5


def test_hosts_that_the_training_table_does_not_name():
    weights = urls.fit_addresses(urls.labelled_addresses())
    # made-up hosts
    wanted = """www.symphony.example.org blog.woodwork.example.com geology.example.net www.townhall.example.org painting.example.com
                podcast.example.net www.harbour.example.com physics.example.org village.example.net m.football.example.com""".split()
    unwanted = """casinoworld.example.com live-poker.example.net cheapviagra.example.org bestporn.example.com loans-payday.example.net
                  watches-replica.example.com ads.example.net betting-tips.example.org xxxcams.example.com pharmacy-discount.example.net""".split()
    assert not {h for h, *_ in urls.labelled_addresses()} & {*wanted, *unwanted}
    right = [urls.unwanted_probability(f"{h} /en/7".encode(), weights) < 0.5 for h in wanted]
    right += [urls.unwanted_probability(f"{h} /en/7".encode(), weights) >= 0.5 for h in unwanted]
    assert sum(right) >= 18


def grown_tree(spark, texts, words):
    """Tree over texts in which the given words are the symbols, each with the same chance without a context."""
    codes = word_codes(b" ".join(words))[0]
    every = np.concatenate([codes, [suffix_tree.END, suffix_tree.BEGIN]])
    uses = Counter(w for t in texts for w in t.encode().split())
    n = [*(uses[w] for w in words), len(texts), len(texts)]
    rows = [(int(c), k, 1 / (len(codes) + 1)) for c, k in zip(every.view(np.int64), n, strict=True)]
    alone = spark.createDataFrame(rows, "code long, n long, chance double")
    tree = suffix_tree.grow_tree(docs_of(spark, texts), code_filter(alone), alone).toArrow()
    after, step = (suffix_tree.Entries(tree["code"], tree[c]) for c in ("after", "step"))
    return every[:-1], after, step


def test_chances_after_a_context_add_up_to_one(spark):
    texts = ["a b"] * 300 + ["a c"] * 100 + ["a d"]  # "d" follows "a" too rarely to be listed
    every, after, step = grown_tree(spark, texts, [b"a", b"b", b"c", b"d"])
    context = every[:1]
    pairs = np.array([suffix_tree.rows_of_symbols(np.array([context[0], s]))[1][0] for s in every])
    assert step.find(context)[0].all() and after.find(pairs)[0].sum() < len(every)
    rows = np.concatenate([[suffix_tree.END, context[0], s] for s in every])
    alone = np.full(len(every), np.log10(1 / len(every)))
    got = suffix_tree.chances(rows, np.arange(2, len(rows), 3), alone, after, step)
    assert (10 ** got).sum() == pytest.approx(1)


def test_contexts_are_learned_within_any_corpus(spark):
    # 200 uses of "a b" are a small share of the second corpus
    texts = ["a b"] * 200 + ["a c"] * 3
    for more in (0, 3000):
        every, after, step = grown_tree(spark, texts + ["x " * 1000] * more, [b"a", b"b", b"c", b"x"])
        pairs = np.concatenate([suffix_tree.rows_of_symbols(np.array([every[0], s]))[1] for s in every[1:3]])
        assert step.find(every[:1])[0].all() and after.find(pairs)[0].all()
