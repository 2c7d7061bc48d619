"""Mine collocations: short phrases whose words occur together far more often than apart.

Texts are cut into pieces at punctuation. Each task builds a two-way FM-index over the word numbers of
some megabytes of text in one language, and extends intervals to the left and right to list the phrases in
it with their counts, which are then summed over all tasks. A phrase can only be frequent
if its parts are, so phrases are counted by length, and each pass extends only what may still
become frequent in the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliogrid.llm.fm_index import LEFT, RIGHT, TwoWayIndex
from heliogrid.llm.storage import stored
from heliogrid.llm.texts import bound_batches, read_texts, utf8

LONGEST = 3
LEAST = 10
# A phrase is dropped if at least this share (percent) of its uses stand in one longer phrase.
INSIDE_PERCENT = 50
TOP = 2000
MICRO = 1_000_000
UNKNOWN = "und"

# Text indexed at once, unless a single text is longer.
SHARD_BYTES = 3 << 20
# Phrases handed on in one batch.
BATCH_PHRASES = 50_000
# Filters of frequent phrases have this many bits (8 MB) for any corpus. Phrases that share a bit cost work, never results.
FILTER_BITS = 26

BORDER = b"\xff"  # no UTF-8 text holds this byte
PREPARED = bytes.maketrans(
    b".,;:!?\n\v\f\r" + bytes(range(65, 91)), BORDER * 10 + bytes(range(97, 123)))


def slot(lang: Column, words: Column, size: int) -> Column:
    """Place of a phrase in the filters."""
    mixed = reduce(lambda s, k: F.shiftrightunsigned(s, 1).bitwiseXOR(F.xxhash64(F.get(words, F.lit(k)))), range(size), F.xxhash64(lang))
    return mixed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def phrase_filter(frequent: DataFrame, size: int) -> np.ndarray:
    """Bits of the frequent phrases (lang, phrase) of ``size`` words."""
    at = frequent.select(slot(F.col("lang"), F.split("phrase", " "), size).alias("slot"))
    words = at.select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 AS int))").alias("bits"))
    found = words.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


class Shard:
    """Phrases of some texts of one language."""

    def __init__(self, lang: str, texts: list[bytes], longest: int) -> None:
        prepared = BORDER.join(texts).translate(PREPARED).replace(BORDER, b" " + BORDER + b" ")
        # numbers follow first appearance, so the border is 0
        numbered = pa.array([BORDER, *prepared.split()], pa.binary()).dictionary_encode()
        self.kinds = numbered.dictionary
        self.words = pa.concat_arrays([pa.array([b""], pa.binary()), self.kinds[1:]]).cast(pa.string())
        self.index = TwoWayIndex(numbered.indices.to_numpy(), max(1, longest - 1))
        self.lang = np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42))

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in self.kinds.to_pylist()), np.uint64, len(self.kinds))

    def may_be_frequent(self, phrases: list[np.ndarray], known: np.ndarray) -> np.ndarray:
        mixed = reduce(lambda s, w: (s >> np.uint64(1)) ^ self.hashes[w], phrases, self.lang)
        at = (mixed & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        return (known[at >> 6] >> (at & 63)) & 1 == 1

    def phrases(self, size: int, filters: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
        """Phrases of ``size`` words whose shorter parts pass the filters, with their counts."""
        words = [np.arange(1, len(self.words))]
        found = self.index.symbols(words[0])
        for length, known in enumerate(filters[: size - 1], 1):
            kept = self.may_be_frequent(words, known)
            words, found = [w[kept] for w in words], found[kept]
            side = LEFT if length % 2 else RIGHT
            again = (1 - side, side)[: size - 1 - length]  # sides take turns
            origin, new, found = self.index.extensions(side, found, again)
            words = [w[origin] for w in words]
            part = [new, *words[:-1]] if side == LEFT else [*words[1:], new]
            words = [new, *words] if side == LEFT else [*words, new]
            kept = (new > 0) & self.may_be_frequent(part, known)  # 0 is the border between pieces
            words, found = [w[kept] for w in words], found[kept]
        return pc.binary_join_element_wise(*(self.words.take(pa.array(w)) for w in words), " "), found.sizes


def count_phrases(docs: DataFrame, size: int, filters: list[np.ndarray]) -> DataFrame:
    """Counts over all texts (lang, phrase, n) of the phrases of ``size`` words whose parts pass the filters."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    names = ["lang", "phrase", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: defaultdict[str, list[bytes]] = defaultdict(list)
        held: defaultdict[str, int] = defaultdict(int)

        def listed(lang: str) -> Iterator[pa.RecordBatch]:
            held.pop(lang)
            phrases, counts = Shard(lang, waiting.pop(lang), size).phrases(size, shared.value)
            for at in range(0, len(counts), BATCH_PHRASES):
                part = slice(at, at + BATCH_PHRASES)
                n = len(counts[part])
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, n), phrases[part], pa.array(counts[part], pa.int64())], names)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                waiting[lang].append(text)
                held[lang] += len(text) + 1
                if held[lang] > SHARD_BYTES:
                    yield from listed(lang)
                elif sum(held.values()) > 2 * SHARD_BYTES:  # many languages
                    yield from listed(max(held, key=held.get))
        for lang in list(held):
            yield from listed(lang)

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(run, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def weakest_cuts(phrases: DataFrame, parts: DataFrame, longest: int) -> DataFrame:
    """Score of each phrase at the cut into two parts where it is lowest, with the counts of both parts."""
    words = F.split("phrase", " ")
    size = F.size(words)
    cuts = F.filter(
        F.array(*(F.struct(
            F.lit(k).alias("cut"), F.array_join(F.slice(words, 1, k), " ").alias("first"),
            F.array_join(F.slice(words, k + 1, longest), " ").alias("last"), (size > k).alias("inside")) for k in range(1, longest))),
        lambda c: c["inside"])
    rows = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("c")).select("lang", "phrase", "a", "c.*")
    rows = rows.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    rows = rows.join(parts.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r")), ["lang", "last"])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}  # products of up to 38 digits
    rows = rows.withColumns({f"{c}_exact": v for c, v in exact.items()}).withColumn(
        "score", F.expr(f"(a_exact * a_exact * {MICRO}) div (l_exact * r_exact)"))
    least = F.min(F.struct("score", "cut", "l", "r")).alias("least")
    return rows.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "least.l", "least.r", "least.score")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best score first.

    ``docs`` has lang and text; other columns are ignored. A null text is empty, and a null lang is
    ``und``. Returns lang, rank, phrase, its count a, the counts l and r of its parts, the language's
    words n, and the score. Phrases used less than ``least`` times do not count. Ties go by a, then by phrase.
    """
    docs = docs.select("lang", "text")
    every = stored(count_phrases(docs, 1, []))
    totals = every.groupBy("lang").agg(F.sum("n").alias("words"))
    levels = [every.where(F.col("n") >= least)]
    filters: list[np.ndarray] = []
    for size in range(2, longest + 1):
        filters.append(phrase_filter(levels[-1], size - 1))
        levels.append(stored(count_phrases(docs, size, filters).where(F.col("n") >= least)))
    phrases = reduce(DataFrame.unionByName, levels[1:])
    # a phrase within a longer one is also within one that is a single word longer
    words = F.split("phrase", " ")
    within = F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "), F.array_join(F.slice(words, 2, longest), " ")))
    longer = phrases.where(F.size(words) > 2).select("lang", within.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("n"))).select("lang", "phrase", "n")
    scored = weakest_cuts(own, reduce(DataFrame.unionByName, levels[:-1]), longest)
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # first the best of each part of a language, so that no task sorts a whole one
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals) if totals.count() < 10_000 else totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collocations of each language over all documents."""
    return collocations(read_texts(spark, base_dir))
