"""Fingerprint texts so that few edits change few digits.

A walk reads a text character by character and stays on each for a random number of steps, which
depends on the character and the step but is the same for all texts. Where two texts agree, their walks
soon fall into step again after an edit, so the texts' edit distance turns into the
number of steps at which the walks see different characters. The fingerprint notes what a walk
sees at sampled steps. Texts whose fingerprints agree in a whole band of digits are
candidates, which all digits then confirm or refute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.texts import bound_batches, read_texts
from heliogrid.operators.sizing import cut_lineage

DIGITS = 256
BAND_DIGITS = 8
SEED = 42
# The walks' random numbers repeat after this many steps.
PERIOD = 4096
# Documents in a run of neighbours that is handled together, about.
RUN_ROWS = 4000
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps spent on each kind of character from each step on, sampled steps for each length of walk, and digits."""
    random = np.random.default_rng(SEED)
    leaves = random.integers(0, 2, (256, PERIOD), np.int64)
    leaves[:, -1] = 1
    steps = np.tile(np.arange(PERIOD), (256, 1))
    leaving = np.where(leaves == 1, steps, PERIOD)
    stay = np.minimum.accumulate(leaving[:, ::-1], axis=1)[:, ::-1] - steps + 1
    # Each digit samples one step of the walk. A longer walk moves it on with the chance that makes all steps alike
    # likely, so walks of nearly equal length sample nearly the same steps.
    samples = np.zeros((DIGITS, 64), np.int64)
    for k in range(1, samples.shape[1]):
        samples[:, k] = np.minimum((samples[:, k - 1] + 1) / random.random(DIGITS), 2.0**60).astype(np.int64)
    return stay.ravel(), samples, random.integers(1, 16, 256).astype(np.uint8)


STAY, SAMPLES, DIGIT = _random_tables()


def embed(texts: list[str]) -> np.ndarray:
    """Digits (0 to 15) of each text's fingerprint; all 0 for an empty text.

    All walks advance together, the longest texts first, so that those still walking are a leading part.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    begins = np.cumsum(lengths) - lengths
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    kinds = ((codes ^ (codes >> 8)) & 255).astype(np.int64)
    arrivals = np.zeros(len(codes), np.int64)
    now = np.zeros(len(texts), np.int64)
    starts = begins[order]
    walking = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left").tolist()
    for t, n in enumerate(walking):
        at = starts[:n] + t
        step = now[:n]
        arrivals[at] = step
        step += STAY[kinds[at] * PERIOD + (step & (PERIOD - 1))]
    out = np.zeros((len(texts), DIGITS), np.uint8)
    for k, i in enumerate(order):
        if lengths[i]:
            span = slice(begins[i], begins[i] + lengths[i])
            sampled = SAMPLES[np.arange(DIGITS), (SAMPLES < now[k]).sum(axis=1) - 1]
            out[i] = DIGIT[kinds[span][np.searchsorted(arrivals[span], sampled, "right") - 1]]
    return out


def as_text(digits: np.ndarray) -> list[str]:
    return [HEX[row].tobytes().decode() for row in digits]


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Deal documents into runs of falling doc_id, sorted, each followed by the first document of the next run.

    Returns (run, tail, doc_id, text); ``tail`` marks the rows that only end a run. The last
    document of all is followed by the first. Null ids come last. Runs are as many as the rows ask for, so none is large.
    """
    rows = docs.count()
    runs = rows // RUN_ROWS + 1
    shares = [k / runs for k in range(1, runs)] + [1.0]
    tops = docs.agg(F.percentile_approx("doc_id", shares, F.lit(max(10_000, 20 * runs))).alias("tops")).first()["tops"]
    tops = np.unique(np.array(tops or [0], np.int64))  # the largest id of each run

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def places(ids: pd.Series) -> pd.Series:
        run = np.searchsorted(tops, ids.to_numpy(np.int64))
        top = tops[np.minimum(run, len(tops) - 1)] == ids
        # the largest id of a run also ends the run above it; that of the highest run ends the lowest
        return pd.Series([[2 * r, 2 * ((r + 1) % len(tops)) + 1] if t else [2 * r] for r, t in zip(run, top, strict=True)])

    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    dealt = docs.select("doc_id", "text", order.alias("place")).withColumn("key", F.explode(places("place")))
    return (
        dealt.withColumn("run", F.shiftright("key", 1)).repartition("run")
        .sortWithinPartitions("key", F.desc("place"), "text")
        .select("run", (F.col("key") % 2 == 1).alias("tail"), "doc_id", "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare it with that and with the next document.

    The next document is the one with the next smaller doc_id. Likeness is the share of equal digits. A null text
    counts as an empty one, which is like other empty texts only. Equal texts
    have equal fingerprints. Columns besides doc_id and text are ignored.
    """
    bound_batches(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, edited string").fields])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if len(held) > 1:
                yield from rows(held)
                held = held.slice(len(held) - 1)  # the last row may be followed by one of the next batch

    def rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = [t or "" for t in table["text"].to_pylist()]
        real = np.flatnonzero(~table["tail"].to_numpy()[:-1])
        changed = [edited(texts[k], texts[k + 1]) for k in real]
        digits = embed(texts + changed)
        own, after, new = digits[real], digits[real + 1], digits[len(texts) :]
        made = [
            pa.array([len(texts[k]) for k in real], pa.int64()), pa.nulls(len(real), pa.string()),
            pa.array(as_text(own), pa.string()), pa.array(as_text(new), pa.string()),
            pa.array((own == new).mean(axis=1)), pa.array((own == after).mean(axis=1)), pa.array(changed, pa.string()),
        ]
        ids = table["doc_id"].combine_chunks().take(pa.array(real))
        yield pa.RecordBatch.from_arrays([ids, *made], names=schema.names)

    found = with_neighbours(docs).select("tail", "doc_id", "text").mapInArrow(compare, schema)
    return found.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))


def similar_texts(docs: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints that agree in a band and in at least ``min_likeness`` of all digits.

    Returns (a, b, likeness), where a < b are the smallest doc_ids with those fingerprints, so copies
    are not expanded into pairs.
    """
    bound_batches(docs.sparkSession)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits = as_text(embed([t or "" for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digits, pa.string())], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.StringType())])
    kinds = cut_lineage(docs.select("doc_id", "text").mapInArrow(prints, schema)
                        .groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    bands = F.array(*(F.concat(F.lit(f"{k}:"), F.substring("fingerprint", k + 1, BAND_DIGITS))
                      for k in range(0, DIGITS, BAND_DIGITS)))
    banded = kinds.select("doc_id", F.explode(bands).alias("band"))
    pairs = banded.withColumnRenamed("doc_id", "a").join(banded.withColumnRenamed("doc_id", "b"), "band")
    pairs = pairs.where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(kinds.select(F.col("doc_id").alias(side), F.col("fingerprint").alias(f"print_{side}")), side)
    equal = F.aggregate(F.sequence(F.lit(1), F.lit(DIGITS)), F.lit(0), lambda n, k: n + (
        F.substr("print_a", k, F.lit(1)) == F.substr("print_b", k, F.lit(1))).cast("int"))
    return pairs.select("a", "b", (equal / DIGITS).alias("likeness")).where(F.col("likeness") >= min_likeness)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version of it, with their likeness."""
    return compare_with_edits(read_texts(spark, base_dir)).drop("edited")
