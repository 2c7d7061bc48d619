"""The lake: flattened daily grids as Parquet, partitioned by kind, year, month and day.

Landing a day replaces only that day's partition (dynamic partition
overwrite), so reruns of a day never duplicate it and never touch other days.
Reads state the wanted days on the partition columns, so only their folders
are listed and read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid import schemas
from heliogrid.functions.calendar import to_day
from heliogrid.sources.store import table_exists

LAKE_PARTITIONS = ["kind", "year", "month", "day"]
# Rows per lake file at most, so one day's file stays a bounded write.
MAX_RECORDS_PER_FILE = 2_000_000


def land(frame: DataFrame, lake_root: str, kind: str, compression: str = "gzip") -> None:
    """Write flattened rows (every variable kept) into the lake, replacing the days they hold."""
    schemas.check_kind(kind)
    out = frame.select(
        "*",
        F.lit(kind).alias("kind"),
        F.year("time").alias("year"),
        F.month("time").alias("month"),
        F.dayofmonth("time").alias("day"),
    ).sortWithinPartitions(*LAKE_PARTITIONS)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(lake_root)
    )


def days_predicate(start, end) -> Column:
    """Partition predicate selecting lake days from ``start`` to ``end`` inclusive."""
    s, e = to_day(start), to_day(end)
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return (day >= F.lit(s)) & (day <= F.lit(e))


def lake_schema(kind: str, columns: list[str]) -> T.StructType:
    """Declared read schema: coordinates, time, the chosen variables and the partition columns."""
    fields = [
        T.StructField("time", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ] + [T.StructField(c, T.DoubleType()) for c in columns]
    fields += [
        T.StructField("kind", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
    return T.StructType(fields)


def read_lake(spark: SparkSession, lake_root: str, kind: str, start, end, columns: list[str] | None = None) -> DataFrame:
    """Lake rows of one kind and day range, with the chosen variables declared.

    Extra variables in the files are ignored and absent ones read as NULL.
    """
    schemas.check_kind(kind)
    cols = list(columns) if columns is not None else list(schemas.GRID_VARIABLES[kind])
    if not table_exists(spark, lake_root):
        return spark.createDataFrame([], lake_schema(kind, cols))
    return (
        spark.read.schema(lake_schema(kind, cols))
        .option("basePath", lake_root)
        .parquet(lake_root)
        .where((F.col("kind") == F.lit(kind)) & days_predicate(start, end))
    )


def lake_day_counts(spark: SparkSession, lake_root: str, kind: str, start, end) -> DataFrame:
    """(day, rows) for each lake day of a kind in the range that holds rows."""
    return (
        read_lake(spark, lake_root, kind, start, end, columns=[])
        .groupBy(F.make_date("year", "month", "day").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )

