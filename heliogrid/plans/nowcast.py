"""Estimate daily solar irradiance for the days that its lagging source has not delivered yet.

How much sunlight reaches the top of the atmosphere follows from latitude and day alone. The share
of it that has lately reached the ground at a point is carried over to the day to estimate, which
follows the season where a plain mean of past days lags behind it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.calendar import to_day
from heliogrid.functions.keys import nan_to_null
from heliogrid.session import prepare
from heliogrid.sources.tables import read_grid

METRIC = "ALLSKY_SFC_SW_DWN"
# Days by which irradiance arrives later than meteorology.
LAG_DAYS = 5
# Days whose share of sunlight an estimate rests on.
WINDOW_DAYS = 60
# Share taken for points without any earlier value.
USUAL_SHARE = 0.5
SOLAR_CONSTANT = 1361.0  # W/m²
TILT = math.radians(23.44)


def sunlight_above(lat: Column, day: Column) -> Column:
    """Daily mean irradiance at the top of the atmosphere in W/m²; 0 in polar night."""
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    declination = F.asin(F.lit(math.sin(TILT)) * F.sin(angle - 1.39))
    phi = F.radians(lat)
    # half the length of the day as an angle; tan(90°) is finite in floating point
    sunset = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -F.tan(phi) * F.tan(declination))))
    distance = 1 + 0.033 * F.cos(angle)
    mean = sunset * F.sin(phi) * F.sin(declination) + F.cos(phi) * F.cos(declination) * F.sin(sunset)
    return F.greatest(F.lit(0.0), distance * mean * (SOLAR_CONSTANT / math.pi))


def estimate_days(flux: DataFrame, start, end, lag_days: int = LAG_DAYS) -> DataFrame:
    """Estimate (lon, lat, day, predicted) for each point and day of the range.

    An estimate for a day uses only rows that are at least ``lag_days`` older, so later rows never change it.
    """
    spark = flux.sparkSession
    first, last = to_day(start), to_day(end)
    if last < first:
        return spark.createDataFrame([], "lon double, lat double, day date, predicted double")
    daily = flux.groupBy("lon", "lat", F.to_date("time").alias("day")).agg(F.avg(nan_to_null(METRIC)).alias("actual"))
    wanted = flux.select("lon", "lat").distinct().select(
        "lon", "lat", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day"))
    # a point's values and the days to estimate go through one window; there is a row per day, however often it landed
    rows = daily.where("actual IS NOT NULL").select("lon", "lat", "day", "actual", F.lit(False).alias("wanted")).unionByName(
        wanted.select("lon", "lat", "day", F.lit(None).cast("double").alias("actual"), F.lit(True).alias("wanted")))
    above = sunlight_above(F.col("lat"), F.col("day"))
    rows = rows.withColumn("above", above).withColumn("number", F.unix_date("day")).withColumn(
        "known", F.when(F.col("actual").isNotNull(), F.col("above")))
    point = Window.partitionBy("lon", "lat").orderBy("number")
    shares = []
    for window in (point.rangeBetween(-lag_days - WINDOW_DAYS + 1, -lag_days), point.rangeBetween(Window.unboundedPreceding, -lag_days)):
        received, total = F.sum("actual").over(window), F.sum("known").over(window)
        shares.append(F.when(total > 1.0, received / total))
    return rows.withColumn("share", F.coalesce(*shares, F.lit(USUAL_SHARE))).where("wanted").select(
        "lon", "lat", "day", (F.col("share") * F.col("above")).alias("predicted"))


def irradiance_nowcast(spark: SparkSession, base_dir: str, start="2022-03-01", end=None) -> DataFrame:
    """Estimated all-sky irradiance of every grid point from ``start`` to ``end``, by default the latest meteorology day."""
    prepare(spark)
    if end is None:
        end = read_grid(spark, base_dir, schemas.GEOS).agg(F.to_date(F.max("time"))).first()[0]
    flux = read_grid(spark, base_dir, schemas.FLUX).select("lon", "lat", "time", METRIC)
    return estimate_days(flux, start, end if end is not None else "1970-01-01")
