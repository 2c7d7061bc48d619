"""Quality rules: plain counts on words and lines, then a comparison with trusted texts.

Texts that pass the count rules are compared with two multinomials over
hashed byte n-grams: one of trusted texts, one of the whole corpus. The sum
of log-likelihood ratios divided by the text's length says how much more a
text looks like the trusted ones. Each language has the same share in both, so a text
is not judged by its language. Ratios are stored as whole numbers, so that a
text's sum, and with it the verdict, is the same in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliogrid.llm.grams import hashed_grams
from heliogrid.llm.texts import bound_batches, filter_texts, read_texts, score_texts, utf8
from heliogrid.operators.sizing import bounded_broadcast
from heliogrid.sources.tables import read_table

GRAM_BYTES = 3
GRAM_BITS = 16
MICRO = 1_000_000
CORPUS_SHARE = 0.001
# Languages that a task counts side by side, a megabyte each.
LANGUAGES_AT_ONCE = 50
# As many n-grams of a language's corpus are added to its trusted ones, so that few trusted texts weigh little.
PRIOR_GRAMS = 10_000

# Mean log ratio per n-gram below which a text is unlike the trusted ones.
THRESHOLD = -0.05

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

WHITE = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class LikenessModel:
    """Log ratio (millionths) of the trusted and the corpus multinomial for each n-gram hash."""

    ratios: np.ndarray

    def score(self, text: bytes) -> float:
        """Mean log ratio per byte; 0 for an empty text."""
        total = sum(int(self.ratios[g].sum()) for g in hashed_grams(text, GRAM_BYTES, GRAM_BITS))
        return total / MICRO / len(text) if text else 0.0


def fit_likeness(docs: DataFrame, trusted_ids: DataFrame) -> LikenessModel:
    """Count n-gram hashes over all documents and over the trusted ones.

    ``trusted_ids`` holds any number of doc_id values. If ``docs`` has a column ``lang``, the trusted texts of each
    language are weighted to its share of the corpus; null counts as a language of its own. A language
    without trusted texts is represented by its corpus. Without trusted or
    any documents every ratio is zero, and no text is rejected for it.
    """
    bound_batches(docs.sparkSession)
    size = 1 << GRAM_BITS
    trusted = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    texts = docs.select("doc_id", "text", lang.alias("lang"))
    marked = texts.join(bounded_broadcast(trusted), "doc_id", "left").select("text", "trusted", "lang")

    def rows(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            seen = np.flatnonzero(found[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), *map(pa.array, found[:, seen])],
                ["lang", "gram", "n", "n_trusted"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, trusted, lang in zip(utf8(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:]), strict=True):
                if lang not in counts and len(counts) == LANGUAGES_AT_ONCE:
                    yield from rows(counts)
                    counts = {}
                total = counts.setdefault(lang, np.zeros((2, size), np.int64))
                for grams in hashed_grams(text, GRAM_BYTES, GRAM_BITS):
                    found = np.bincount(grams, minlength=size)
                    total[0] += found
                    if trusted:
                        total[1] += found
        yield from rows(counts)

    by_language = marked.mapInArrow(count, "lang string, gram long, n long, n_trusted long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
    # a language has at most one row for each hash
    whole = Window.partitionBy("lang")
    n_lang, n_trusted = F.sum("n").over(whole), F.sum("n_trusted").over(whole)
    target = (F.col("n_trusted").cast("double") * n_lang + PRIOR_GRAMS * F.col("n")) / (n_trusted + PRIOR_GRAMS)
    # exact sums, whatever the order of the languages
    exact = F.sum(F.col("target").cast("decimal(30,6)")).cast("double")
    totals = by_language.select("gram", "n", target.alias("target")).groupBy("gram").agg(
        F.sum("n").alias("n"), exact.alias("target")).toPandas()
    counts = np.zeros((2, size))
    counts[:, totals["gram"].to_numpy(np.int64)] = totals[["n", "target"]].to_numpy(float).T
    if not counts[0].sum():
        return LikenessModel(np.zeros(size, np.int64))
    corpus, target = counts / counts.sum(axis=1, keepdims=True)
    # a small share of the corpus in the target bounds the ratio of n-grams that the trusted texts are too few to show
    target = (1 - CORPUS_SHARE) * target + CORPUS_SHARE * corpus
    ratios = np.log(np.divide(target, corpus, out=np.ones(size), where=corpus > 0))
    return LikenessModel(np.rint(ratios * MICRO).astype(np.int64))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more in the text.

    Windows are compared by 64-bit hashes of their words.
    """
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(REPEAT_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    begins = np.flatnonzero(np.isin(windows, twice))
    change = np.zeros(len(words) + 1, np.int64)
    change[begins] += 1
    change[begins + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: bytes, n_chars: int) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; ``n_chars`` is the text's length in code points."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        n_chars - len(text) + len(text.translate(None, WHITE)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _judge(model: LikenessModel, threshold: float) -> Callable[[pa.Array], list]:
    def judge(column: pa.Array) -> list:
        texts = utf8(column)
        chars = pc.fill_null(pc.utf8_length(column), 0).to_pylist()
        counts = np.array([text_counts(t, n) for t, n in zip(texts, chars, strict=True)], np.int64).reshape(-1, 5)
        n_words, repeats = counts[:, 0], counts[:, 4]
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        likeness = np.array([model.score(t) for t in texts], float)
        return [*counts.T, failed, ~failed & (likeness >= threshold), likeness]

    return judge


def quality_verdicts(docs: DataFrame, model: LikenessModel, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, rule result, likeness to trusted texts and verdict of every document.

    A null or empty text has no words and fails the rules. Repeated rows are
    judged alike, each on its own. Columns besides doc_id and text are ignored.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    outputs = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, likeness double"
    return score_texts(docs, outputs, lambda: _judge(shared.value, threshold))


def keep_good(docs: DataFrame, model: LikenessModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, with all their columns."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], np.ndarray]:
        judge = _judge(shared.value, threshold)
        return lambda column: judge(column)[-2]

    return filter_texts(docs, start)


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> LikenessModel:
    """Fit with all the documents labelled as good quality as the trusted ones."""
    return fit_likeness(docs, labels.where(F.col("quality") == 1))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_texts(spark, base_dir)
    return quality_verdicts(docs, fit_from_labels(docs, read_table(spark, base_dir, "labels")))
