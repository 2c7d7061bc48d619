"""Group spelling variants: link each rare word to a far more frequent one that is one edit away.

A word with one edit keeps either its first or its last half. So a word is looked up by either half,
which must match exactly, and then extended across the other half with one edit, in a two-way
FM-index over the vocabulary with a border between words. The vocabulary is dealt out to tasks by
halves, so that words that share one meet.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm.cells import meet
from heliogrid.llm.fm_index import LEFT, RIGHT, TwoWayIndex
from heliogrid.llm.storage import stored
from heliogrid.llm.texts import bound_batches, read_texts, utf8

MIN_LENGTH = 7
MIN_COUNT = 2
# A variant's form is at least this many times as frequent.
TIMES = 10
# One word in so many, chosen by a hash, loses a character, to have known misspellings in every text.
DAMAGE = 31
# Words indexed in one task.
CELL_WORDS = 20_000
# Distinct words counted by a task before it hands them on.
COUNTED = 400_000

# Longest runs of letters up to U+00FF; each character is one byte in Latin-1.
LETTERS = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")


def damaged(word: str, prefix: int) -> str:
    """The word, without one character if its hash says so. ``prefix`` is the CRC-32 of what stands before it."""
    code = zlib.crc32(word.encode(), prefix)
    if code % DAMAGE:
        return word
    at = code % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame) -> DataFrame:
    """Words of at least ``MIN_LENGTH`` letters with their number of uses (word, n), at least ``MIN_COUNT``.

    Only A-Z are lower-cased. A null text has no words; a null doc_id is written as nothing in the hash.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def taken() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                prefix = zlib.crc32(b"%s:" % (b"" if key is None else str(key).encode()))
                for word, n in Counter(LETTERS.findall(text.lower().decode())).items():
                    result = damaged(word, prefix)
                    if len(result) >= MIN_LENGTH:
                        counts[result] += n
            if len(counts) > COUNTED:
                yield taken()
        yield taken()

    counted = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class Vocabulary:
    """Index over the first ``held`` of some words, and all of them as rows of character codes, from either end."""

    def __init__(self, words: list[str], held: int) -> None:
        self.lengths = np.array([len(w) for w in words])
        width = int(self.lengths.max()) + 2
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        begins = np.cumsum(self.lengths) - self.lengths
        word = np.repeat(np.arange(len(words)), self.lengths)
        place = np.arange(len(letters)) - np.repeat(begins, self.lengths)
        known, codes = np.unique(letters, return_inverse=True)
        self.rows = np.zeros((2, len(words), width), np.int64)
        self.rows[RIGHT, word, place] = codes + 1
        self.rows[LEFT, word, np.repeat(self.lengths, self.lengths) - 1 - place] = codes + 1
        # 0 stands before, between and behind the words
        inside = int(self.lengths[:held].sum())
        text = np.zeros(inside + held + 1, np.int64)
        text[np.arange(inside) + word[:inside] + 1] = codes[:inside] + 1
        self.index = TwoWayIndex(text, width + 1, len(known) + 1)
        self.borders = np.cumsum(text == 0) - 1

    def near(self, side: int, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked word, word one edit away) that agree in the ``exact`` letters before the edit.

        Words are read towards ``side``, so LEFT starts from their last letters.
        """
        index, rows, lengths = self.index, self.rows[side], self.lengths[asked]
        border = index.symbols(np.zeros(len(asked), np.int64))
        starts, sizes = border.starts[side], border.sizes
        waiting: list[tuple[np.ndarray, ...]] = []  # words after their edit: number, interval, next letter
        for at in range(int(lengths.max()) + 1 if len(asked) else 0):
            open_ = np.flatnonzero((exact <= at) & (at <= lengths) & (sizes > 0))
            letter = rows[asked, at]
            if len(open_):
                # words with the same beginning share its interval
                _, first, group = np.unique(starts[open_], return_index=True, return_inverse=True)
                chosen = open_[first]
                found = border[chosen]
                found.starts[side][:], found.sizes[:] = starts[chosen], sizes[chosen]
                origin, symbols, longer = index.extensions(side, found, (side,))
                ends = np.searchsorted(origin, np.arange(len(first)), "right")
                many = np.diff(ends, prepend=0)[group]
                who = np.repeat(open_, many)
                child = np.arange(len(who)) + np.repeat(ends[group] - np.cumsum(many), many)
                other = (symbols[child] != 0) & (symbols[child] != letter[who])
                who, child = who[other], child[other]
                new = longer.starts[side][child], longer.sizes[child]
                waiting.append((who, *new, np.full(len(who), at)))  # one more letter
                inside = at < lengths[who]
                waiting.append((who[inside], new[0][inside], new[1][inside], np.full(int(inside.sum()), at + 1)))  # another letter
                # one letter less; of equal neighbours only the first is left out
                less = open_[(at < lengths[open_]) & ((exact[open_] == at) | (letter[open_] != rows[asked[open_], at - 1]))]
                waiting.append((less, starts[less], sizes[less], np.full(len(less), at + 1)))
            going = np.flatnonzero(at < lengths)
            starts[going], sizes[going] = index.step(side, starts[going], sizes[going], letter[going])
        who, start, size, at = (np.concatenate(x) for x in zip(*waiting, strict=True)) if waiting else [np.zeros(0, np.int64)] * 4
        pairs = []
        while len(who):
            start, size = index.step(side, start, size, rows[asked[who], at])
            ended = at == lengths[who]
            done = ended & (size > 0)
            # a whole word stands once in the index, between two borders
            edge = self.borders[index.places(side)[start[done]]]
            pairs.append((who[done], edge - 1 if side == RIGHT else edge))
            going = ~ended & (size > 0)
            who, start, size, at = who[going], start[going], size[going], at[going] + 1
        if not pairs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        who, other = (np.concatenate(x) for x in zip(*pairs, strict=True))
        return who, other


def summed_up(held: pa.Table, sought: pa.Table) -> pa.Table:
    """Number and best of the near words of each sought word, among the held ones."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    if not held.num_rows or not sought.num_rows:
        return schema.empty_table()
    counts = dict(zip(held["word"].to_pylist(), held["n"].to_pylist(), strict=True))
    words = sorted(counts)
    uses = np.array([counts[w] for w in words])
    words += sorted(set(sought["asked"].to_pylist()) - counts.keys())
    numbers = {w: k for k, w in enumerate(words)}
    vocabulary = Vocabulary(words, len(counts))
    asked_all = np.array([numbers[w] for w in sought["asked"].to_pylist()])
    sides = sought["side"].to_numpy()
    # a word may be held for one half only; pairs that share another one meet in its own cell
    width = int(vocabulary.lengths.max()) + 2
    halves = pc.utf8_length(held["half"]).to_numpy() + width * held["side"].to_numpy()
    held_for = 2 * width * np.array([numbers[w] for w in held["word"].to_pylist()]) + halves
    found = []
    for side in (RIGHT, LEFT):
        asked = asked_all[sides == side]
        half = vocabulary.lengths[asked] // 2
        exact = half if side == RIGHT else vocabulary.lengths[asked] - half
        who, near = vocabulary.near(side, asked, exact)
        met = np.isin(2 * width * near + width * side + exact[who], held_for)
        who, near = who[met], near[met]
        if side == LEFT and len(who):
            # pairs with equal first halves are found from there
            first = vocabulary.rows[RIGHT][:, : int(half.max())]
            alike = (first[asked[who]] == first[near]) | (np.arange(first.shape[1]) >= half[who, None])
            who, near = who[~alike.all(axis=1)], near[~alike.all(axis=1)]
        found.append((asked[who], near))
    who, near = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((near, -uses[near], who))
    who, near = who[order], near[order]
    asked, first, n_near = np.unique(who, return_index=True, return_counts=True)
    best = near[first]
    return pa.table([[words[k] for k in asked], n_near, [words[k] for k in best], uses[best]], schema=schema)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word (word, n) with words one edit away: their number ``n_near``, and the most frequent one with its n.

    Of equally frequent words the first in code-point order is taken. Words must be distinct and in
    letters up to U+00FF.
    """
    length = F.length("word")
    # a word is held under the halves of words that are one letter shorter, as long, or one longer
    halves = F.array_distinct(F.array(F.floor((length - 1) / 2), F.floor(length / 2), F.floor((length + 1) / 2)))
    lasts = F.array_distinct(F.array(length - 1 - F.floor((length - 1) / 2), length - F.floor(length / 2),
                                     length + 1 - F.floor((length + 1) / 2)))
    held = vocabulary.select("word", "n", F.explode(F.concat(
        F.transform(halves, lambda k: F.struct(F.lit(RIGHT).alias("side"), F.left("word", k.cast("int")).alias("half"))),
        F.transform(lasts, lambda k: F.struct(F.lit(LEFT).alias("side"), F.right("word", k.cast("int")).alias("half"))),
    )).alias("key")).select("word", "n", "key.*")
    half = F.floor(length / 2)
    sought = vocabulary.select(F.col("word").alias("asked"), F.explode(F.array(
        F.struct(F.lit(RIGHT).alias("side"), F.left("word", half.cast("int")).alias("half")),
        F.struct(F.lit(LEFT).alias("side"), F.right("word", (length - half).cast("int")).alias("half")),
    )).alias("key")).select("asked", "key.*")
    held, sought = meet(held, sought, ["side", "half"], ("word", "asked"), CELL_WORDS)
    partial = held.groupBy("cell").cogroup(sought.groupBy("cell")).applyInArrow(
        summed_up, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def group_variants(vocabulary: DataFrame, times: int = TIMES) -> DataFrame:
    """Form and root of every word (word, n): the far more frequent near word, and the last one when forms are followed.

    Returns word, n, form, root, n_near and form_n. A form has at least ``times`` (over 1) the uses of its
    word; words without one are their own root. An empty vocabulary gives an empty result.
    """
    near = stored(near_words(vocabulary))
    rows = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(F.col("form_n") >= times * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")),
    ))
    links = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # uses grow with each link, which bounds the length of a chain; each pass doubles the links followed
    most = rows.agg(F.max("n")).first()[0] or 1
    followed = 1
    while followed < log10(most) / log10(times):
        onwards = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        followed *= 2
    return rows.join(links, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the long words of all documents."""
    return group_variants(stored(count_words(read_texts(spark, base_dir))))
