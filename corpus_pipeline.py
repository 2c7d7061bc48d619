"""Turn the raw documents into a clean, mixed and tokenized corpus, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliogrid.llm import language, mixing, pieces, quality, simhash
from heliogrid.llm.storage import stored
from heliogrid.llm.texts import bound_batches, fold, read_texts
from heliogrid.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and look like those labelled as good."""
    return quality.keep_good(docs, quality.fit_from_labels(docs, read_table(spark, sf_dir, "labels")))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names."""
    model = language.fit_languages(docs.where(~fold("doc_id", 4, 2)), pieces.read_model())
    return language.keep_known_languages(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return simhash.keep_one_copy(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents' encoded and decoded texts."""
    return pieces.token_digests(docs, pieces.read_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("language ID", drop_unknown_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one returns."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
