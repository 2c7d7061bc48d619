"""Nearest vectors by angle, found through cross-polytope hashing.

A fast pseudo-rotation (random signs and Hadamard transforms) turns each unit vector, and the signed
axis nearest to the result names its bucket. Several tables with rotations of their own hold every vector. A
query looks into the buckets of its nearest axes in each table, and all vectors found there are
compared with it exactly. How many buckets it takes is measured on a sample against a full search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliogrid.llm.cells import meet
from heliogrid.llm.storage import stored
from heliogrid.llm.texts import read_texts

NEAREST = 5
TABLES = 4
# Share of true neighbours that a query should find, as measured on the sample.
RECALL = 0.97
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 300
# Vectors that a bucket holds on average, where there are enough for that.
BUCKET_ROWS = 400
# Vectors compared in one task.
CELL_ROWS = 20_000
# Products held at once while vectors are compared.
BLOCK = 4_000_000

FOUND = "query_id long, vec_id long, score double"


def rotated(vectors: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Pseudo-random rotation of the rows, padded with zeros to a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        out *= flips
        half = 1
        while half < width:  # Hadamard transform
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return out


@dataclass
class Buckets:
    """Buckets of the tables: the nearest signed axis, and for many vectors a second one among fewer axes."""

    second_axes: int = 0

    def scores(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """How near each unit vector is to each bucket of a table."""
        first = rotated(vectors, (table, 0))
        first = np.concatenate([first, -first], axis=1)
        if not self.second_axes:
            return first
        second = rotated(vectors, (table, 1))[:, : self.second_axes]
        second = np.concatenate([second, -second], axis=1)
        return (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)

    @classmethod
    def for_size(cls, rows: int, width: int) -> Buckets:
        first, second = 2 << max(0, width - 1).bit_length(), 0
        while first * max(1, 2 * second) * BUCKET_ROWS < rows and 2 * second < first:
            second = max(1, 2 * second)
        return cls(second)


def usable(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(Row numbers, vectors) for each length of vector, without those that have no direction."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
        fine = np.isfinite(values).all(axis=1) & values.any(axis=1)
        yield rows[fine], values[fine]


def unit(vectors: np.ndarray) -> np.ndarray:
    # the largest component is divided out first, so that squares neither vanish nor overflow
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def probes_for(sample: np.ndarray, buckets: Buckets, tables: int, nearest: int, recall: float) -> int:
    """Buckets to look into in each table so that ``recall`` of the sample's true neighbours are found."""
    asked = sample[:SAMPLE_QUERIES]
    alike = asked @ sample.T
    alike[np.arange(len(asked)), np.arange(len(asked))] = -2
    true = np.argsort(-alike, axis=1)[:, : min(nearest, len(sample) - 1)]
    needed = np.full(true.shape, np.inf)
    for table in range(tables):
        for k, scores in enumerate(map(lambda v: buckets.scores(v[None], table)[0], asked)):
            held = buckets.scores(sample[true[k]], table).argmax(axis=1)
            needed[k] = np.minimum(needed[k], (scores[None, :] > scores[held, None]).sum(axis=1) + 1)
    return int(np.quantile(needed, recall, method="higher")) if needed.size else 1


def bucketed(rows: DataFrame, buckets: Buckets, tables: int, probes: int | None = None) -> DataFrame:
    """Each usable vector (id, vector) with its bucket in every table, or with the ``probes`` nearest ones."""
    step = 256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, vectors in usable(batch.column(1)):
                for begin in range(0, len(numbers), step):
                    chosen, units = numbers[begin : begin + step], unit(vectors[begin : begin + step])
                    for table in range(tables):
                        scores = buckets.scores(units, table)
                        if probes is None:
                            found = scores.argmax(axis=1)[:, None]
                        elif probes >= scores.shape[1]:
                            found = np.tile(np.arange(scores.shape[1]), (len(units), 1))
                        else:
                            found = np.argpartition(-scores, probes - 1, axis=1)[:, :probes]
                        taken = pa.array(np.repeat(chosen, found.shape[1]))
                        n = len(taken)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(taken), batch.column(1).take(taken), pa.array(np.full(n, vectors.shape[1])),
                            pa.array(np.full(n, table)), pa.array(found.ravel()),
                        ], names=["id", "vector", "width", "table", "bucket"])

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(run, f"id long, vector {kind}, width long, table long, bucket long")


def nearest_of(ids: np.ndarray, vectors: np.ndarray, asked_ids: np.ndarray, asked: np.ndarray, nearest: int) -> list[np.ndarray]:
    """Nearest vectors of each query: query ids, ids and exact cosines, more than ``nearest`` only where they are all but equal."""
    # of equal vectors only those with the smallest ids can be among the nearest
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    begins = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
    place = np.arange(len(ids)) - np.repeat(begins, np.diff(np.r_[begins, len(ids)]))
    ids, vectors = ids[place <= nearest], vectors[place <= nearest]
    held, sought = unit(vectors), unit(asked)
    out = []
    step = max(1, BLOCK // len(ids))
    for begin in range(0, len(asked), step):
        alike = sought[begin : begin + step] @ held.T
        alike[asked_ids[begin : begin + step, None] == ids[None, :]] = -2
        if alike.shape[1] > nearest:
            least = np.partition(alike, -nearest, axis=1)[:, -nearest, None]
        else:
            least = np.full((len(alike), 1), -1.5)
        who, which = np.nonzero((alike >= least - 1e-12) & (alike > -1.5))
        for part in range(0, len(who), BLOCK // held.shape[1]):
            q, v = who[part : part + BLOCK // held.shape[1]] + begin, which[part : part + BLOCK // held.shape[1]]
            # summed row by row, so equal vectors get equal scores wherever they are compared
            out.append((asked_ids[q], ids[v], (sought[q] * held[v]).sum(axis=1)))
    return [np.concatenate(x) for x in zip(*out, strict=True)] if out else []


def compare(nearest: int, held: pa.Table, sought: pa.Table) -> pa.Table:
    """Nearest vectors among those in the buckets that each query looks into."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def groups(side: pa.Table) -> dict[tuple, tuple[np.ndarray, pa.ChunkedArray]]:
        keys = np.stack([side[c].to_numpy() for c in ("width", "table", "bucket")], axis=1) if side.num_rows else np.zeros((0, 3))
        found, group = np.unique(keys, axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        parts = np.split(order, np.cumsum(np.bincount(group.ravel(), minlength=len(found)))[:-1]) if len(found) else []
        return {tuple(k): rows for k, rows in zip(found, parts, strict=True)}

    def values(side: pa.Table, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        chosen = side.select(["id", "vector"]).take(pa.array(rows)).combine_chunks()
        flat = pc.list_flatten(chosen["vector"]).cast(pa.float64()).to_numpy()
        return chosen["id"].to_numpy(), flat.reshape(-1, int(width))

    there, out = groups(held), []
    for key, rows in groups(sought).items():
        if key in there and (found := nearest_of(*values(held, there[key], key[0]), *values(sought, rows, key[0]), nearest)):
            out.append(found)
    return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], schema=schema) if out else schema.empty_table()


def best(found: DataFrame, nearest: int) -> DataFrame:
    """The ``nearest`` best rows of each query, numbered from 1; equal scores go by vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, tables: int = TABLES,
                    recall: float = RECALL) -> DataFrame:
    """The nearest vectors of each query by cosine: query_id, rank, vec_id, score.

    Both sides have vec_id (distinct) and embedding; other columns are ignored. A vector is never its own
    neighbour. Null and zero vectors and those with null or non-finite components take no part, and vectors are
    compared with those of their own length. Queries that find fewer than ``nearest`` in
    their buckets are compared with all vectors, so they get all there are.
    """
    held, asked = (side.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
                   for side in (vectors, queries))
    sample = held.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    parts = [v for _, v in usable(sample)] if len(sample) else []
    common = unit(max(parts, key=len)) if parts else np.zeros((0, 1))
    buckets = Buckets.for_size(held.count(), common.shape[1])
    probes = probes_for(common, buckets, tables, nearest, recall) if len(common) > 1 else 1

    def search(sought: DataFrame, tables: int, probes: int) -> DataFrame:
        left, right = meet(
            stored(bucketed(held, buckets, tables)),
            stored(bucketed(sought, buckets, tables, probes).withColumnRenamed("id", "query_id")),
            ["width", "table", "bucket"], ("id", "query_id"), CELL_ROWS)
        right = right.withColumnRenamed("query_id", "id")
        return left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(lambda a, b: compare(nearest, a, b), FOUND)

    found = stored(best(search(asked, tables, probes), nearest))
    enough = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("id"))
    few = stored(asked.join(enough, "id", "left_anti"))
    if not few.isEmpty():
        every = 1 << 62  # all buckets of one table hold all vectors
        found = found.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(
            best(search(few, 1, every), nearest))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest vectors of every fiftieth vector of the table of embeddings."""
    vectors = read_texts(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
