"""Zero-based row positions in input order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_input_ordinal(frame: DataFrame, name: str = "ordinal") -> DataFrame:
    """Add the zero-based position of each row in file order (files by path, then by offset).

    Each input split is counted once (one row per split), the running offsets
    of that small table are joined back, and each row adds its rank inside
    its split. Row order inside a split is the generated id's order.
    """
    tagged = frame.select(
        "*",
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), ["_file", "_block"])
    return joined.select(
        *frame.columns, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(name)
    )
