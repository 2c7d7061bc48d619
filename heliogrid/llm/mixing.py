"""Mix sources to target shares by whole copies and an order sample of documents.

Each source has a target number of words. Every document is taken as many
whole times as the target holds the source. What is left is filled by Pareto
order sampling: each document draws a random number u, documents are ranked by the odds
of u divided by the odds of their inclusion, and the first ones are taken
until the words are reached. The random numbers come from a hash of the
document's id, so the same mix comes out each time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliogrid.llm.texts import read_texts
from heliogrid.operators.sizing import cut_lineage

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
# Ranks are cut into this many ranges to find where a source reaches its target.
RANGES = 1 << 16
SEED = 17


def word_count(column: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order (null last) get the weights in turn and share
    ``share`` times all words by them. No source gives more than ``most``
    times its own words; what it can't give goes to the others by weight.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-8")) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), names
    while open_:
        total = sum(weight[s] for s in open_)
        above = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not above:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in above:
            targets[s] = most * sizes[s]
        left -= sum(targets[s] for s in above)
        open_ = [s for s in open_ if s not in above]
    return targets


def plan_mix(sized: DataFrame, seed: int = SEED) -> DataFrame:
    """How much of each source to take, from rows of doc_id, source and size in words.

    Returns one row per source: its words (source_size), its target, the whole
    copies of every document, and the rank below which a document is taken
    once more. The list of sources must fit in memory.
    """
    totals = {r["source"]: r["size"] or 0 for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals)
    whole = {s: int(targets[s] // n) if n else 0 for s, n in totals.items()}
    plan = sized.sparkSession.createDataFrame(
        [(s, n, float(targets[s]), whole[s], float(targets[s] - whole[s] * n), 0.0) for s, n in totals.items()],
        "source string, source_size long, target double, whole int, left double, below double",
    )
    ranked = join_plan(sized, plan).withColumn("rank", sample_rank(seed)).withColumn(
        "range", F.floor(F.col("rank") * RANGES)
    )
    # sums per range of ranks find the range in which a source reaches its target; only its rows are then ordered
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    border = (
        ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.max("left").alias("left"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left")))
        .select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before")
    )
    # rows of equal rank are taken or left together
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    reached = (
        ranked.join(F.broadcast(border), ranked["source"].eqNullSafe(border["_source"])
                    & (ranked["range"] == border["_range"]))
        .withColumn("so_far", F.col("before") + so_far)
        # the document at the border is taken if that brings the sum closer to the target
        .groupBy("source", "range")
        .agg(F.max(F.when(F.col("so_far") - F.col("size") / 2 <= F.col("left"), F.col("rank"))).alias("last"))
        .collect()
    )
    below = {r["source"]: r["range"] / RANGES if r["last"] is None else math.nextafter(r["last"], 2) for r in reached}
    return sized.sparkSession.createDataFrame(
        [(s, n, float(targets[s]), whole[s], float(targets[s] - whole[s] * n), below.get(s, 0.0))
         for s, n in totals.items()],
        plan.schema,
    )


def join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Give each document the plan of its source; the plan has one row per source and is broadcast."""
    plan = plan.withColumnRenamed("source", "_source")
    return docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan["_source"])).drop("_source")


def sample_rank(seed: int) -> Column:
    """Rank in [0, 1] of a document of a planned source: odds of a random number by odds of inclusion."""
    share = F.col("left") / F.greatest(F.col("source_size"), F.lit(1))
    inclusion = F.least(F.greatest(share, F.lit(1e-9)), F.lit(1 - 1e-9))
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / F.lit(float(1 << 53))
    odds = (random / (1 - random)) / (inclusion / (1 - inclusion))
    return odds / (1 + odds)


def copies(seed: int = SEED) -> Column:
    """Times that the mix takes a document of a planned source."""
    return F.col("whole") + (sample_rank(seed) < F.col("below")).cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with its own columns.

    Rows with the same doc_id and source are taken alike; documents with a
    null source form a source of their own. An empty table gives an empty mix.
    """
    plan = plan_mix(document_sizes(docs))
    names = plan.columns[1:]
    own = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source")
    taken = join_plan(own, plan).withColumn("copies", copies()).drop(*names)
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Words of each document, target of its source, and words that the mix takes from it.

    A null text has no words. Columns besides doc_id, text and source are ignored.
    """
    sized = document_sizes(docs)
    return join_plan(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), copies().alias("copies")
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    return mix_report(read_texts(spark, base_dir))
