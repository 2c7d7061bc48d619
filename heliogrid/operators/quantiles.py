"""Exact quantiles without gathering a group's values in one task.

Values are first reduced to (group, value, count). That table is range
partitioned on (group, value), so every partition holds a contiguous slice
of each group's sorted values, however large a group is. One small table of
per-partition totals gives each partition its starting rank, a running sum
inside the partition gives every distinct value its rank interval, and the
values at the two ranks around ``p * (n - 1)`` are interpolated linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliogrid.operators.sizing import bounded_broadcast, cut_lineage


def exact_quantiles(values: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """(group, p, quantile) for every group with values; NULL values are skipped.

    The quantile at ``p`` sits at position ``p * (n - 1)`` of the sorted
    values (counting from 0), interpolating between neighbours, so 1, 2, 3, 4
    give 1.75, 2.5 and 3.25 for the quartiles.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = cut_lineage(
        counts.repartitionByRange(group, value).select("*", F.spark_partition_id().alias("_pid"))
    )
    per_part = ranged.groupBy("_pid", group).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounded_broadcast(
        per_part.select("_pid", group, F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_offset")),
        materialize=False,
    )
    upto = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(offsets, ["_pid", group]).select(
        group, value,
        (F.col("_offset") + F.sum("_c").over(upto) - F.col("_c")).alias("_first"),
        (F.col("_offset") + F.sum("_c").over(upto) - F.lit(1)).alias("_last"),
    )
    totals = per_part.groupBy(group).agg(F.sum("_pc").alias("_n"))
    targets = totals.select(
        group, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"), "_n"
    ).select(
        group, "p",
        (F.col("p") * (F.col("_n") - 1)).alias("_pos"),
    ).select(
        group, "p", "_pos",
        F.floor("_pos").alias("_lo"),
        F.ceil("_pos").alias("_hi"),
    )
    targets = bounded_broadcast(targets, materialize=False)
    lo = ranked.join(targets, group).where((F.col("_first") <= F.col("_lo")) & (F.col("_lo") <= F.col("_last"))).select(
        group, "p", "_pos", "_lo", F.col(value).alias("_vlo"))
    hi = ranked.join(targets, group).where((F.col("_first") <= F.col("_hi")) & (F.col("_hi") <= F.col("_last"))).select(
        group, "p", F.col(value).alias("_vhi"))
    return lo.join(hi, [group, "p"]).select(
        group, "p",
        (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"),
    )
