"""Bring rows with equal keys together in tasks of a bounded size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.operators.sizing import cut_lineage


def meet(held: DataFrame, sought: DataFrame, keys: list[str], ids: tuple[str, str], rows: int) -> tuple[DataFrame, DataFrame]:
    """Add a column ``cell`` to both sides, so that any two rows with equal keys share exactly one cell for that key.

    A cell gets about ``rows`` rows of a side. A key with more is cut into parts on either side
    by a hash of the row's id (``ids`` names its column on each side), and each part meets every part of the other side.
    A cell holds rows of many keys. Keys of null never meet. Both sides are read twice.
    """
    counted = held.groupBy(*keys).agg(F.count("*").alias("held")).join(
        sought.groupBy(*keys).agg(F.count("*").alias("sought")), keys)
    cut = counted.select(*keys, F.ceil(F.col("held") / rows).alias("parts"), F.ceil(F.col("sought") / rows).alias("other"))
    large = cut_lineage(cut.where("parts > 1 OR other > 1"))  # at most one key for every ``rows`` rows
    grid = large.agg(F.max(F.col("parts") * F.col("other"))).first()[0] or 1
    cells = max(grid, ceil(held.count() / rows))

    def dealt(side: DataFrame, by: str, held_side: bool) -> DataFrame:
        names = side.columns
        known = side.join(F.broadcast(large), keys, "left").fillna(1, ["parts", "other"])
        own, across = (F.col(c) for c in (("parts", "other") if held_side else ("other", "parts")))
        part = F.pmod(F.xxhash64(by), own)
        each = F.explode(F.sequence(F.lit(0).cast("long"), across - 1)).alias("_each")
        spread = known.select(*names, "other", part.alias("_part"), each)
        row, column = (F.col(c) for c in (("_part", "_each") if held_side else ("_each", "_part")))
        # the parts of a key lie in a grid of neighbouring cells, so no two of them share one
        cell = F.pmod(F.pmod(F.xxhash64(*keys), F.lit(cells)) + row * F.col("other") + column, F.lit(cells))
        # tasks of a stated number are not merged, however little they read: a cell's work is in its pairs
        return spread.select(*names, cell.alias("cell")).repartition(cells, "cell")

    return dealt(held, ids[0], True), dealt(sought, ids[1], False)
