"""Compare the readings tables with the lake day by day, and repair the days that differ.

A day is summed up by its number of rows and by sums of two hashes of each row. The
sums don't depend on the rows' order and count each repeat, so two days with equal sums hold the same
rows equally often. Only these sums are compared; rows are moved for the days to be repaired alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.calendar import SPAN_END, SPAN_START
from heliogrid.operators.sizing import cut_lineage
from heliogrid.session import prepare
from heliogrid.sources import lake
from heliogrid.sources.readings import create_readings_table, read_readings, readings_rows, replace_days

SUMS = ["first_low", "first_high", "second_low", "second_high"]


def day_sums(rows: DataFrame) -> DataFrame:
    """(day, rows, sums of row hashes) of readings rows; NULL counts as equal to NULL."""
    values = [c for c in rows.columns if c != "dt"]
    # hashing skips NULL, so where the NULLs are is hashed too
    fields = [F.col(c) for c in values] + [F.col(c).isNull() for c in values]
    hashed = rows.select(
        F.to_date("time").alias("day"), F.xxhash64(*fields).alias("first"), F.xxhash64(F.lit("second"), *fields).alias("second"))
    halves: list[Column] = []
    for h in ("first", "second"):  # halves of 32 bits can be summed over two billion rows of a day
        halves += [F.sum(F.col(h).bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"{h}_low"), F.sum(F.shiftrightunsigned(h, 32)).alias(f"{h}_high")]
    return hashed.groupBy("day").agg(F.count("*").alias("rows"), *halves)


def compare_days(lake_rows: DataFrame, table_rows: DataFrame, kind: str) -> DataFrame:
    """One row per lake day: both row counts, and whether the table's day is ``missing``, the ``same`` or ``differs``."""
    table = day_sums(table_rows)
    table = table.select("day", *[F.col(c).alias(f"table_{c}") for c in table.columns if c != "day"])
    same = reduce(Column.__and__, (F.col(c) == F.col(f"table_{c}") for c in ["rows", *SUMS]))
    return day_sums(lake_rows).join(table, "day", "left").select(
        F.lit(kind).alias("kind"), "day", F.col("rows").alias("lake_rows"), F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
        F.when(F.col("table_rows").isNull(), "missing").when(same, "same").otherwise("differs").alias("status"))


def reconcile_readings(spark: SparkSession, lake_root: str, tables_root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Make every lake day of the range stand in the readings tables exactly as one load gives it.

    The tables are ``{tables_root}/{kind}_readings``. Missing days are loaded and differing ones replaced;
    all others, and days that the lake doesn't hold, stay as they are. Returns what was found before the repair:
    kind, day, lake_rows, table_rows and status. After a stop the next run repairs what is left.
    """
    prepare(spark)
    reports = []
    for kind in schemas.KINDS:
        path = f"{tables_root.rstrip('/')}/{kind}_readings"
        create_readings_table(spark, path, kind)
        landed = lake.read_lake(spark, lake_root, kind, start, end, schemas.TABLE_METRICS[kind])
        report = cut_lineage(compare_days(readings_rows(landed, kind), read_readings(spark, path, kind), kind))
        wrong = [r["day"] for r in report.where("status != 'same'").select("day").collect()]
        if wrong:
            days = F.make_date("year", "month", "day").isin(wrong)  # reads only these days' folders
            replace_days(spark, landed.where(days), path, kind, wrong)
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)
