"""Find toxic texts by the words that toxic and ordinary texts use differently.

As for the lowest order of a Kneser-Ney model, a word counts by the number of different
words before it, so copies of a passage add nothing. Every word has a log ratio of its
probabilities in both classes. The ratio is smoothed by the evidence for it: that of a rare word
is drawn towards zero, but never cut off. A text's score is the sum of its words' log ratios
divided by its number of words, turned into a probability by a logistic
curve fitted on texts that the word counts don't include.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm.texts import bound_batches, fold, labelled_sample, read_texts, score_texts, utf8
from heliogrid.operators.sizing import cut_lineage
from heliogrid.sources.tables import read_table

# Training documents per class, at most.
SAMPLE_ROWS = 6000
# Share of words, before any is seen, whose use depends on the class.
TELLING = 0.01
# How evenly the other words are spread over the classes; lower values allow for topics and languages.
EVENNESS = 30.0
# Score from which a text is predicted to be toxic.
TOXIC_SCORE = 0.7


def log_chance(toxic: np.ndarray, ordinary: np.ndarray, a: float, b: float) -> np.ndarray:
    """Log probability of both counts if the toxic share of a word's uses has a beta distribution."""
    log_gamma = np.vectorize(lgamma, otypes=[float])
    return (log_gamma(toxic + a) + log_gamma(ordinary + b) - log_gamma(toxic + ordinary + a + b)
            + lgamma(a + b) - lgamma(a) - lgamma(b))


def fit_words(words: list[bytes], counts: np.ndarray, totals: np.ndarray) -> dict[bytes, float]:
    """Log ratio of the toxic and the ordinary probability of each word, times the probability that it has one.

    ``counts`` has the number of different words before each word in toxic and in ordinary texts, and
    ``totals`` the sums over all words. A word without uses would get zero.
    """
    share = totals[0] / totals.sum()
    (toxic, ordinary), place = np.unique(counts, axis=1, return_inverse=True)
    telling = log_chance(toxic, ordinary, 0.5, 0.5) + np.log(TELLING)
    even = log_chance(toxic, ordinary, EVENNESS * share, EVENNESS * (1 - share)) + np.log(1 - TELLING)
    ratio = np.log((toxic + share) / share) - np.log((ordinary + 1 - share) / (1 - share))
    ratio = ratio / (1 + np.exp(np.clip(even - telling, -50, 50)))
    return dict(zip(words, ratio[place.ravel()].tolist(), strict=True))


@dataclass
class ToxicityModel:
    ratios: dict[bytes, float]
    slope: float = 0.0
    offset: float = 0.0

    def mean(self, texts: pa.Array) -> np.ndarray:
        """Each text's log ratio divided by its number of words; 0 without words."""
        ratio = self.ratios.get
        words = [t.lower().split() for t in utf8(texts)]
        return np.array([sum(filter(None, map(ratio, w))) / max(1, len(w)) for w in words], float)

    def probability(self, mean: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * mean + self.offset, -50, 50)))


def fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight pull towards zero."""
    x = np.stack([values, np.ones(len(values))], axis=1)
    w = np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        pull = 1e-6 * w
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag([1e-6, 1e-6]), x.T @ (p - labels) + pull)
    return float(w[0]), float(w[1])


def words_before(texts: DataFrame) -> DataFrame:
    """For each word, the number of different words before it in toxic and in ordinary texts."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.array_remove(F.split(F.translate("text", capitals, capitals.lower()), r"[\x20\x09-\x0D]+"), "")
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), words.alias("word"))
    return (
        texts.select("toxic", F.explode(pairs).alias("pair")).select("toxic", "pair.before", "pair.word")
        .where("word IS NOT NULL").distinct()
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from labelled documents: up to ``per_class`` of each class, chosen by a hash of the id.

    A third of the sample fits the logistic curve, the rest the word counts.
    Without documents of both classes every text scores one half.
    """
    bound_batches(docs.sparkSession)
    chosen = labelled_sample(labels.select("doc_id", F.col("toxic").cast("int")), "toxic", per_class)
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(3)) == 0
    counts = cut_lineage(words_before(sample.where(~for_curve)))
    totals = np.array(counts.agg(F.sum("toxic"), F.sum("ordinary")).first(), float)
    if not np.all(totals > 0):
        return ToxicityModel({})
    # the sample bounds the number of words
    seen = counts.toPandas()
    model = ToxicityModel(fit_words(
        [w.encode() for w in seen["word"]], seen[["toxic", "ordinary"]].to_numpy(float).T, totals))
    known = score_texts(
        sample.where(for_curve), "mean double", lambda: lambda column: [model.mean(column)], keep=("toxic",)
    ).toPandas()
    if known["toxic"].nunique() == 2:
        model.slope, model.offset = fit_curve(known["mean"].to_numpy(float), known["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text is toxic, and the prediction.

    A null or empty text has a mean log ratio of zero. Columns besides doc_id and text are ignored.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], list]:
        model = shared.value
        return lambda column: [model.probability(model.mean(column))]

    return score_texts(docs, "score double", start).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fixed third of the labels is never learned from."""
    docs = read_texts(spark, base_dir)
    held_out = fold("doc_id", 3, 1)
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
