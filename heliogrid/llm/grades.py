"""Grade texts with an ordinal regression trained on graded ratings.

One set of weights on hashed words and word endings gives each text a value. Ordered thresholds on
that value separate the grades: the chance of a grade above k is the logistic function of the value
less the k-th threshold. That gives an expected grade, and the chance of a good enough grade to select by.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm.texts import bound_batches, fold, labelled_sample, read_texts, score_texts, utf8
from heliogrid.sources.tables import read_table

FEATURE_BITS = 18
# Rated documents of each grade that the model is fitted on, at most.
SAMPLE_ROWS = 3000
ROUNDS = 60
RATE = 0.5
DECAY = 1e-6
# A text is selected if it has at least this chance of at least this grade.
GOOD_GRADE = 1
MIN_TAIL = 0.5


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word endings of a text, and their values: roots of their shares, so that the squares add to 1."""
    words = text.lower().split()
    counts = Counter(words) + Counter([b"\0" + w[-2:] for w in words])
    hashes = np.fromiter(map(crc32, counts), np.int64, len(counts)) & ((1 << FEATURE_BITS) - 1)
    return hashes, np.sqrt(np.fromiter(counts.values(), float, len(counts)) / max(1, 2 * len(words)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; grades are 0 to len(thresholds)

    def above(self, text: bytes) -> np.ndarray:
        """Chance of a grade above each threshold; an empty text has value 0."""
        found, values = features(text)
        value = (self.weights[found] * values).sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - value, -50, 50)))


def fit_grades(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Fit weights and thresholds by gradient steps, scaled for each weight, on the likelihood of the grades."""
    found = np.concatenate([*(r[0] for r in rows), np.zeros(0, np.int64)])
    values = np.concatenate([*(r[1] for r in rows), np.zeros(0)])
    owner = np.repeat(np.arange(len(rows)), np.array([len(r[0]) for r in rows], np.int64))
    weights, seen = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-8)
    # thresholds stay in order because each is the one before it and the exponential of a gap
    gaps, gap_seen = np.concatenate([[-1.0], np.zeros(n_grades - 2)]), np.full(n_grades - 1, 1e-8)
    # every grade weighs the same, however many rows it has
    counts = np.bincount(grades, minlength=n_grades)
    weight = 1 / (np.maximum(1, counts)[grades] * max(1, (counts > 0).sum()))
    for _ in range(ROUNDS if len(rows) else 0):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        value = np.bincount(owner, weights[found] * values, len(rows))
        below = 1 / (1 + np.exp(np.clip(value[:, None] - thresholds, -50, 50)))
        edges = np.concatenate([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))], axis=1)
        k = np.arange(len(rows))
        low, high = edges[k, grades], edges[k, grades + 1]
        step = np.bincount(found, (weight * (1 - low - high))[owner] * values, len(weights)) + DECAY * weights
        chance = np.maximum(high - low, 1e-12)
        by_threshold = np.zeros((len(rows), n_grades + 1))
        by_threshold[k, grades + 1] -= weight * high * (1 - high) / chance
        by_threshold[k, grades] += weight * low * (1 - low) / chance
        after = np.cumsum(by_threshold[:, 1:-1].sum(axis=0)[::-1])[::-1]
        gap_step = after * np.concatenate([[1.0], np.exp(gaps[1:])])
        seen += step**2
        gap_seen += gap_step**2
        weights -= RATE * step / np.sqrt(seen)
        gaps -= 0.1 * gap_step / np.sqrt(gap_seen)
    return GradeModel(weights, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def fit_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int) -> GradeModel:
    """Learn from ratings (doc_id, grade from 0): up to ``SAMPLE_ROWS`` of each grade, chosen by a hash of the id."""
    bound_batches(docs.sparkSession)
    chosen = labelled_sample(ratings, "grade", SAMPLE_ROWS)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start() -> Callable[[pa.Array], list]:
        return lambda column: list(zip(*map(features, utf8(column)), strict=True)) or [[], []]

    found = score_texts(rated, "hashes array<long>, shares array<double>", start, keep=("doc_id", "grade")).toPandas()
    found = found.sort_values("doc_id")
    rows = [(np.asarray(h, np.int64), np.asarray(v, float)) for h, v in zip(found["hashes"], found["shares"], strict=True)]
    return fit_grades(rows, found["grade"].to_numpy(np.int64), n_grades)


def grade_texts(docs: DataFrame, model: GradeModel, good: int = GOOD_GRADE, min_tail: float = MIN_TAIL) -> DataFrame:
    """Expected grade of every text, chance of grade ``good`` or more (tail), and whether that selects it.

    A null text counts as an empty one. Columns besides doc_id and text are ignored.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], list]:
        def grade(column: pa.Array) -> list:
            above = np.array([shared.value.above(t) for t in utf8(column)]).reshape(-1, len(shared.value.thresholds))
            return [above.sum(axis=1), above[:, good - 1], above[:, good - 1] >= min_tail]

        return grade

    return score_texts(docs, "grade double, tail double, kept boolean", start)


def label_grade() -> Column:
    """Grades from labels: 0 for low quality, 1 for good quality but toxic, 2 for good quality."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document; a fixed fifth of the labels is never learned from."""
    docs = read_texts(spark, base_dir)
    held_out = fold("doc_id", 5, 3)
    labels = read_table(spark, base_dir, "labels").where("quality IS NOT NULL AND toxic IS NOT NULL")
    model = fit_ratings(docs, labels.where(~held_out).select("doc_id", label_grade().alias("grade")), 3)
    return grade_texts(docs, model).select("doc_id", held_out.alias("held_out"), "grade", "tail", "kept")
