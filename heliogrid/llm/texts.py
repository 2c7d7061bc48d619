"""Access to whole document texts inside Spark tasks.

Texts travel as Arrow batches of a bounded number of rows and are handled as
UTF-8 bytes. A null text counts as an empty one. Words are runs of bytes
other than the ASCII white space characters, which is what ``bytes.split()``
gives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from heliogrid.sources.tables import read_table

# Rows in one Arrow batch; with texts of a few kilobytes a batch is a few megabytes.
BATCH_ROWS = 1000


def read_texts(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """Read a table that holds texts, with batches small enough for long texts."""
    docs = read_table(spark, base_dir, name)
    bound_batches(spark)
    return docs


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; splits rows into fixed folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def fold(column: str, divisor: int, remainder: int) -> Column:
    """True for the rows of one fold; a null id belongs to none."""
    return F.coalesce(id_remainder(column, divisor) == remainder, F.lit(False))


def utf8(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes, nulls as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def score_texts(docs: DataFrame, outputs: str, start: Callable[[], Callable[[pa.Array], list]],
                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Compute columns from each text, batch by batch.

    ``start`` runs once per task and returns the function that maps a text
    column to one sequence per output column (``outputs`` is their DDL). Only
    ``keep`` and the outputs are returned, so other columns never clash.
    """
    added = T.StructType.fromDDL(outputs)
    schema = T.StructType([docs.schema[c] for c in keep] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = start()
        for batch in batches:
            values = score(batch.column(len(keep)))
            made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=names)

    return docs.select(*keep, "text").mapInArrow(run, schema)


def filter_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """Keep the rows whose text passes; every column comes back as it was."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = start()
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column("text")), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def labelled_sample(labels: DataFrame, column: str, per_value: int) -> DataFrame:
    """Up to ``per_value`` ids for each value of ``column``, chosen by a hash of the id.

    The choice is the same in every run. The result is bounded by the number
    of values (0 and 1, grades, languages), so it can be broadcast.
    """
    values = [r[0] for r in labels.where(F.col(column).isNotNull()).select(column).distinct().collect()]
    parts = [
        labels.where(F.col(column) == v).select("doc_id", column)
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value)
        for v in sorted(values)
    ]
    out = labels.where(F.lit(False)).select("doc_id", column)
    for p in parts:
        out = out.unionByName(p)
    return out


class WordIndex:
    """Numbers the distinct words a task meets, so that costly work is done once per word.

    Memory is bounded: after ``limit`` words the index starts afresh, and with
    it whatever the caller has stored by number.
    """

    def __init__(self, limit: int = 200_000) -> None:
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.known = 0

    def full(self) -> bool:
        return len(self.numbers) > self.limit

    def number(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def fresh(self) -> list:
        """Words numbered since the last call, in order of their numbers."""
        new = list(islice(self.numbers, self.known, None))
        self.known = len(self.numbers)
        return new


class WordValues:
    """Sums over the words of a text of values computed once per distinct word.

    ``values`` maps a list of words to an array with a row per word.
    """

    def __init__(self, values: Callable[[list], np.ndarray], width: int = 1) -> None:
        self.index, self.values, self.width = WordIndex(), values, width
        self.stored = np.zeros((0, width))

    def sums(self, texts: list[list]) -> np.ndarray:
        """One row of sums for each list of words."""
        out = np.zeros((len(texts), self.width))
        step, begin = 2_000_000, 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and (end == begin or size + len(texts[end]) <= step):
                size += len(texts[end])
                end += 1
            if self.index.full():
                self.index.clear()
                self.stored = np.zeros((0, self.width))
            numbers = [self.index.number(words) for words in texts[begin:end]]
            if new := self.index.fresh():
                self.stored = np.concatenate([self.stored, self.values(new).reshape(-1, self.width)])
            for k, n in enumerate(numbers, begin):
                if len(n):
                    out[k] = self.stored[n].sum(axis=0)
            begin = end
        return out
