"""Readings tables, one per grid kind, partitioned by month (``dt``), day and load.

Every load writes partitions of its own, named after it. So a load that runs again under
the same name replaces what it wrote before, streams and batch loads share a
table, and reloading a day touches no other day.

A load that replaces days counts from the moment that a small record of it is written. The record, one file, names
the partitions that the load replaces. So readers see a day's old rows or its new ones, never
both. Read the table with :func:`read_readings`, which goes by the records; replaced partitions stay on disk,
unread, until the table's retention rules remove them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.calendar import month_start, to_day
from heliogrid.functions.keys import nan_to_null
from heliogrid.sources.store import table_exists

PARTITIONS = ["dt", "day", "load"]
# Begins the names of loads that count only once they are recorded.
REPLACING = "replace-"
# One row for each partition that a load replaces, and one without a day for the load itself.
RECORD_SCHEMA = "load string, day date, replaced string"


def readings_rows(frame: DataFrame, kind: str) -> DataFrame:
    """Project grid rows to a readings table: lon, lat, time, chosen metrics (NaN as NULL), dt.

    A chosen metric missing from the frame is an error, as in the source pipeline.
    """
    metrics = schemas.TABLE_METRICS[schemas.check_kind(kind)]
    missing = [m for m in metrics if m not in frame.columns]
    if missing:
        raise ValueError(f"{kind} rows lack chosen metrics {missing}")
    return frame.select(
        F.col("lon").cast("double").alias("lon"),
        F.col("lat").cast("double").alias("lat"),
        F.col("time").cast("timestamp").alias("time"),
        *[nan_to_null(F.col(m).cast("double")).alias(m) for m in metrics],
        month_start("time").alias("dt"),
    )


def create_readings_table(spark: SparkSession, path: str, kind: str) -> None:
    """Create an empty readings table at ``path`` if none exists."""
    if not table_exists(spark, path):
        empty = spark.createDataFrame([], _stored_schema(kind))
        empty.write.mode("append").partitionBy(*PARTITIONS).parquet(path)


def read_readings(spark: SparkSession, path: str, kind: str, days=None) -> DataFrame:
    """Rows of a readings table; with ``days``, only those days' folders are read."""
    rows = _current(spark, path, kind)
    if days is not None:
        rows = rows.where(F.col("day").isin([to_day(d) for d in days]))
    return rows.select(*schemas.readings_schema(kind).names)


def append_readings(rows: DataFrame, path: str, load: str | None = None) -> None:
    """Add projected rows under the name ``load``, by default a new one.

    Loading again under the same name replaces the partitions written before, so a repeated
    batch adds nothing twice. Rows are grouped by day inside each task before writing.
    """
    (
        rows.withColumn("day", F.to_date("time"))
        .withColumn("load", F.lit(load or f"load-{uuid.uuid4().hex}"))
        .sortWithinPartitions("dt", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def replace_days(spark: SparkSession, batch: DataFrame, path: str, kind: str, days) -> DataFrame:
    """Make the chosen days of the table hold exactly ``batch``'s rows of those days.

    The new rows are written first and take the old ones' place in one step, so a stop at any time leaves
    either the old days or the new ones. Other days are not touched. Returns the rows that were loaded.
    """
    chosen = sorted({to_day(d) for d in days})
    create_readings_table(spark, path, kind)
    if not chosen:
        return spark.createDataFrame([], schemas.readings_schema(kind))
    load = f"{REPLACING}{uuid.uuid4().hex}"
    append_readings(readings_rows(batch.where(F.to_date("time").isin(chosen)), kind), path, load)
    earlier = _current(spark, path, kind).where(F.col("day").isin(chosen)).select("day", "load").distinct().collect()
    _record(spark, path, load, [(r["day"], r["load"]) for r in earlier])
    return _stored_rows(spark, path, kind).where(F.col("load") == load).select(*schemas.readings_schema(kind).names)


def _stored_schema(kind: str):
    return schemas.readings_schema(kind).add("day", "date").add("load", "string")


def _stored_rows(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.schema(_stored_schema(kind)).parquet(path)


def _records_path(path: str) -> str:
    return f"{path.rstrip('/')}/_loads/replacements"  # hidden from readers of the table's folder


def _record(spark: SparkSession, path: str, load: str, replaced: list[tuple[dt.date, str]]) -> None:
    """Let a replacing load count from now on, and the partitions (day, load) that it replaces no longer."""
    rows = [(load, None, None)] + [(load, day, old) for day, old in replaced]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(_records_path(path))


def _current(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Rows of the partitions that count; the others are not read."""
    records = _records_path(path)
    # records before files: a load that is recorded in between is not seen yet, and what it replaces still is
    recorded = spark.read.schema(RECORD_SCHEMA).parquet(records).collect() if table_exists(spark, records) else []
    counts = ~F.col("load").startswith(REPLACING) | F.col("load").isin(sorted({r["load"] for r in recorded}))
    replaced = sorted({f"{r['day']}/{r['replaced']}" for r in recorded if r["day"]})
    replaced_now = F.concat_ws("/", F.col("day").cast("string"), F.col("load")).isin(replaced)
    return _stored_rows(spark, path, kind).where(counts & ~replaced_now)
