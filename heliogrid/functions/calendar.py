"""Day and month expressions over UTC day labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First and last day shared by every grid table of the project.
SPAN_START = "2022-01-01"
SPAN_END = "2023-03-31"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(c) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(c), "MMMM")


def month_start(c) -> Column:
    """First day of the month: the partition value ``dt`` of readings tables."""
    return F.trunc(_col(c), "month")


def to_day(value) -> dt.date:
    """Parse ``yyyy-MM-dd`` text or pass a date through; ``None`` means today (UTC)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """Days from ``start`` to ``end`` inclusive as a one-column DataFrame; empty when reversed."""
    s, e = to_day(start), to_day(end)
    frame = spark.range(1).select(
        F.explode(
            F.when(
                F.lit(s) <= F.lit(e),
                F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias(name)
    )
    return frame


def day_of(c) -> Column:
    return F.to_date(_col(c))
