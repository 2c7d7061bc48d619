"""Tell the language of texts with unigram models over the pieces of a public vocabulary.

Each language has a probability for every piece. A word can be written as many
different sequences of pieces; its probability is the sum over all of them,
which a forward pass over the word's bytes adds up. The piece probabilities
are learned from words of each language by expectation maximisation, which
uses the same sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm.pieces import SPACE, read_model
from heliogrid.llm.texts import (
    WordValues,
    bound_batches,
    filter_texts,
    fold,
    labelled_sample,
    read_texts,
    score_texts,
    utf8,
)

# Odd multiplier of the hashes by which stretches of bytes are looked up among the pieces.
BASE = 0x9E3779B97F4A7C15
# Long words are scored in stretches of this many bytes.
STRETCH = 40
# Documents per language that the probabilities are learned from, at most.
SAMPLE_ROWS = 800
ROUNDS = 3
# Words whose spellings are held in memory at once.
GROUP_WORDS = 4096
UNKNOWN = "und"
# Lowest score with which a document counts as written in its predicted language.
MIN_SCORE = 0.5

def piece_keys(pieces: list[bytes]) -> np.ndarray:
    """64-bit hash of each piece: its bytes, the last one first, as digits of a number."""
    return np.array([sum((b + 1) * pow(BASE, k, 1 << 64) for k, b in enumerate(reversed(p))) % (1 << 64) for p in pieces],
                    np.uint64).view(np.int64)


def vocabulary(model: bytes) -> Pieces:
    """The pieces that spell part of a word: all single bytes, and the longer pieces of the vocabulary."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(pieces.get_piece_size())
             if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}
    # words hold a space in front only
    texts = {t for t in texts if len(t) > 1 and b" " not in t[1:]} | {bytes([b]) for b in range(256)}
    keys = piece_keys(sorted(texts))
    if len(set(keys.tolist())) < len(keys):
        raise ValueError("two pieces have the same hash")
    return Pieces(keys, max(map(len, texts)))


@dataclass
class Pieces:
    keys: np.ndarray
    longest: int  # bytes


class Lattice:
    """All the ways to write some words as pieces.

    ``pieces[t][k]`` gives, for the words longer than t bytes, the number of the
    piece of k + 1 bytes that ends at byte t, or -1. Words are ordered from long to short.
    """

    def __init__(self, words: list[bytes], index: pd.Index, longest: int) -> None:
        spelled = [b" " + w for w in words]
        stretches = [(k, s[i : i + STRETCH]) for k, s in enumerate(spelled) for i in range(0, len(s), STRETCH)]
        stretches.sort(key=lambda x: -len(x[1]))
        self.words = np.array([k for k, _ in stretches], np.int64)
        self.lengths = np.array([len(s) for _, s in stretches], np.int64)
        data = np.frombuffer(b"".join(s for _, s in stretches), np.uint8).astype(np.uint64) + np.uint64(1)
        begins = np.cumsum(self.lengths) - self.lengths
        place = np.arange(len(data)) - np.repeat(begins, self.lengths)
        found = np.full((min(longest, STRETCH), len(data)), -1, np.int32)
        code = np.zeros(len(data), np.uint64)
        for k in range(min(len(found), len(data))):
            code[k:] += data[: len(data) - k] * np.uint64(pow(BASE, k, 1 << 64))
            inside = np.flatnonzero(place >= k)
            found[k, inside] = index.get_indexer(code[inside].view(np.int64))
        self.pieces = []
        for t in range(int(self.lengths[0]) if len(words) else 0):
            self.pieces.append(found[: t + 1, begins[: np.searchsorted(-self.lengths, -t)] + t])

    def forward(self, chance: np.ndarray) -> list[np.ndarray]:
        """Probability of the first t bytes of each stretch, for every t; ``chance`` ends with a 0 for no piece."""
        sums = [np.ones((len(self.words), *chance.shape[1:]))]
        for t, rows in enumerate(self.pieces):
            n = rows.shape[1]
            total = np.zeros((n, *chance.shape[1:]))
            for k, ids in enumerate(rows):
                fits = np.flatnonzero(ids >= 0)
                total[fits] += sums[t - k][fits] * chance[ids[fits]]
            sums.append(total)
        return sums

    def totals(self, sums: list[np.ndarray]) -> np.ndarray:
        """Probability of each whole stretch."""
        out = np.empty_like(sums[0])
        for t in np.unique(self.lengths):
            chosen = np.flatnonzero(self.lengths == t)
            out[chosen] = sums[t][chosen]
        return out

    def expected(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece (of one language) over all ways to write the words."""
        sums = self.forward(chance)
        share = weight[self.words] / self.totals(sums)
        after = [np.zeros(len(s)) for s in sums]
        for t in np.unique(self.lengths):
            after[t][np.flatnonzero(self.lengths == t)] = 1.0
        uses = np.zeros(len(chance))
        for t in range(len(self.pieces) - 1, -1, -1):
            for k, ids in enumerate(self.pieces[t]):
                fits = np.flatnonzero(ids >= 0)
                flow = chance[ids[fits]] * after[t + 1][fits]
                np.add.at(uses, ids[fits], sums[t - k][fits] * flow * share[fits])
                after[t - k][fits] += flow
        return uses


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray  # a row per piece and one of zeros, a column per language

    def word_scores(self) -> Callable[[list[bytes]], np.ndarray]:
        """Function that gives each word's log probability in every language."""
        index = pd.Index(self.pieces.keys)

        def score(words: list[bytes]) -> np.ndarray:
            out = np.zeros((len(words), len(self.languages)))
            for begin in range(0, len(words), GROUP_WORDS):
                lattice = Lattice(words[begin : begin + GROUP_WORDS], index, self.pieces.longest)
                np.add.at(out, lattice.words + begin, np.log(lattice.totals(lattice.forward(self.chances))))
            return out

        return score


def learn_language(words: Counter, pieces: Pieces) -> np.ndarray:
    """Piece probabilities that make the given words (with their counts) likely."""
    known, index = list(words), pd.Index(pieces.keys)
    weight = np.array([words[w] for w in known], float)
    chance = np.append(np.full(len(index), 1 / len(index)), 0.0)
    for _ in range(ROUNDS if known else 0):
        uses = np.full(len(index), 0.01)
        for begin in range(0, len(known), GROUP_WORDS):
            group = slice(begin, begin + GROUP_WORDS)
            uses += Lattice(known[group], index, pieces.longest).expected(chance, weight[group])[:-1]
        chance = np.append(uses / uses.sum(), 0.0)
    return chance


def text_words(text: bytes) -> list[bytes]:
    return text.decode("utf-8", "replace").lower().encode().split()


def fit_languages(docs: DataFrame, vocabulary_model: bytes, per_language: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from documents with a known ``lang``: up to ``per_language`` of each, chosen by a hash of the id."""
    bound_batches(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled_sample(known, "lang", per_language).select("doc_id")
    words: dict[str, Counter] = {}
    sample = known.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    counted = sample.select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    for lang, word, n in counted.where("word != ''").groupBy("lang", "word").count().toPandas().itertuples(index=False):
        words.setdefault(lang, Counter())[word.encode()] = n
    pieces = vocabulary(vocabulary_model)
    languages = sorted(words)
    chances = [learn_language(words[lang], pieces) for lang in languages]
    return LanguageModel(languages, pieces, np.stack(chances, axis=1) if chances else np.zeros((len(pieces.keys) + 1, 0)))


def _predict(model: LanguageModel) -> Callable[[pa.Array], list]:
    values = WordValues(model.word_scores(), len(model.languages)) if model.languages else None

    def predict(column: pa.Array) -> list:
        texts = utf8(column)
        lettered = [any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]
        if values is None:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        sums = values.sums([text_words(t) if has else [] for t, has in zip(texts, lettered, strict=True)])
        chances = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = sums.argmax(axis=1)
        score = np.where(lettered, 1 / chances.sum(axis=1), 0.0)
        return [[model.languages[b] if has else UNKNOWN for b, has in zip(best, lettered, strict=True)], score]

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Most likely language of every text, and its probability among the learned ones.

    A null text, or one without a letter, is ``und`` with score 0. Of equally
    likely languages the first in order wins. Columns besides doc_id and text are ignored.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, "lang_pred string, score double", lambda: _predict(shared.value))


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents, with all their columns, whose text is in one of the learned languages."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], np.ndarray]:
        predict = _predict(shared.value)

        def passes(column: pa.Array) -> np.ndarray:
            languages, scores = predict(column)
            return (np.array(languages, object) != UNKNOWN) & (np.asarray(scores) >= min_score)

        return passes

    return filter_texts(docs, start)


def document_languages(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Language of every document; a fixed quarter of the documents is never learned from."""
    docs = read_texts(spark, base_dir)
    held_out = fold("doc_id", 4, 2)
    model = fit_languages(docs.where(~held_out), read_model(model_path))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
