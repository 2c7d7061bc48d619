"""What to ask the hourly point service again: requested days that no reply has answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliogrid.plans.points import POINT_JSON_SCAN_SQL
from heliogrid.sources.point_json import parse_replies_keeping
from heliogrid.sources.tables import read_table

SERIES = ["lat", "lon", "parameter", "time_standard"]
WRONG_REQUEST = 422  # asking the same again cannot help


def _date(column: str) -> Column:
    """A yyyyMMdd text as a date, else null."""
    return F.when(F.col(column).rlike("^[0-9]{8}$"), F.to_date(F.try_to_timestamp(F.col(column), F.lit("yyyyMMdd"))))


def requested_ranges(replies: DataFrame) -> DataFrame:
    """Distinct date ranges asked for in each series, with the number of requests for each."""
    asked = replies.where(~F.col("status").eqNullSafe(WRONG_REQUEST)).select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "time_standard",
        _date("start_date").alias("first"), _date("end_date").alias("last"),
        F.explode(F.array_distinct(F.split("parameters", ";"))).alias("parameter"),
    )
    return asked.where("parameter != '' AND first <= last").groupBy(*SERIES, "first", "last").agg(F.count("*").alias("n"))


def open_ranges(replies: DataFrame) -> DataFrame:
    """Longest runs of consecutive days that were asked for and never answered, per series.

    ``requests`` counts the requests that asked for any day of a run: those begun by its last day, less those that ended
    before its first. So requests and runs of a series that is asked for very often are never paired.
    """
    day = F.explode(F.sequence("first", "last")).alias("day")
    days = requested_ranges(replies).select("*", day).groupBy(*SERIES, "day").agg(
        F.sum(F.when(F.col("day") == F.col("first"), F.col("n")).otherwise(0)).alias("begun"),
        F.sum(F.when(F.col("day") == F.col("last"), F.col("n")).otherwise(0)).alias("ended"))
    values, _ = parse_replies_keeping(replies, ["time_standard"])
    answered = values.select(*SERIES, F.to_date("time").alias("day")).distinct().withColumn("answered", F.lit(True))
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.join(answered, [*SERIES, "day"], "left").select(
        *SERIES, "day", "answered", F.sum("begun").over(so_far).alias("begun"),
        (F.sum("ended").over(so_far) - F.col("ended")).alias("ended_before"))
    run = F.date_sub("day", F.row_number().over(by_day)).alias("run")
    return counted.where("answered IS NULL").select("*", run).groupBy(*SERIES, "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        (F.max("begun") - F.min("ended_before")).alias("requests"),
    ).drop("run")


def point_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges to ask the point service for again, per location, parameter and time standard."""
    return open_ranges(read_table(spark, base_dir, "point_responses"))


POINT_REQUEST_PLAN_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, latitude AS lat, longitude AS lon, time_standard, unnest(string_split(parameters, ';')) AS parameter,
         try_strptime(start_date, '%Y%m%d')::date AS first, try_strptime(end_date, '%Y%m%d')::date AS last
  FROM point_responses WHERE status IS DISTINCT FROM {WRONG_REQUEST}
), days AS (
  SELECT lat, lon, parameter, time_standard, request_id, unnest(generate_series(first, last, INTERVAL 1 DAY))::date AS day
  FROM asked WHERE parameter != '' AND first <= last
), answered AS (
  SELECT DISTINCT s.lat, s.lon, s.parameter, r.time_standard, s.time::date AS day
  FROM ({POINT_JSON_SCAN_SQL}) s JOIN point_responses r USING (request_id)
), missing AS (
  SELECT *, day - dense_rank() OVER (PARTITION BY lat, lon, parameter, time_standard ORDER BY day)::INTEGER AS run
  FROM days ANTI JOIN answered USING (lat, lon, parameter, time_standard, day)
)
SELECT lat, lon, parameter, time_standard, min(day) AS start_day, max(day) AS end_day, count(DISTINCT request_id) AS requests
FROM missing GROUP BY lat, lon, parameter, time_standard, run
"""
