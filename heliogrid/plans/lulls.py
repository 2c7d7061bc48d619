"""Spells of little sun and little wind, which a renewable supply has to bridge from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliogrid.plans.models import DEFAULT_RADIUS_M, city_models
from heliogrid.plans.views import CITY_DAILY_SUMMARY_SQL, city_daily_frame

WIND, SUN = "WS2M", "ALLSKY_SFC_SW_DWN"
DEFAULT_SHARE = 0.5


def low_spells(daily: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Longest runs of consecutive days on which wind and sun are both below ``share`` times the city's own means.

    ``daily`` has one row per city and day. A day without a row, or without one of the values, ends a spell.
    Means, days and spells of a city share one shuffle; a city has no more rows than the calendar has days.
    """
    city = Window.partitionBy("city_id")
    low = (F.col(WIND) < share * F.avg(WIND).over(city)) & (F.col(SUN) < share * F.avg(SUN).over(city))
    days = daily.select("city_id", F.to_date("time").alias("day"), WIND, SUN, low.alias("low")).where("low")
    # consecutive days less their places in order give the same date
    spell = F.date_sub("day", F.row_number().over(city.orderBy("day"))).alias("spell")
    return days.select("*", spell).groupBy("city_id", "spell").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count("*").alias("days"),
        F.avg(WIND).alias(WIND), F.avg(SUN).alias(SUN),
    ).drop("spell")


def renewable_lulls(spark: SparkSession, base_dir: str, share: float = DEFAULT_SHARE,
                    radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Each city's spells of days with little sun and little wind within the radius."""
    _, geos, flux = city_models(spark, base_dir, radius, None)
    return low_spells(city_daily_frame(geos, flux), share)


RENEWABLE_LULLS_SQL = f"""
WITH s AS ({CITY_DAILY_SUMMARY_SQL}),
m AS (SELECT city_id, avg({WIND}) AS wind, avg({SUN}) AS sun FROM s GROUP BY city_id),
low AS (
  SELECT s.city_id, s.time::date AS day, s.{WIND}, s.{SUN} FROM s JOIN m USING (city_id)
  WHERE s.{WIND} < {DEFAULT_SHARE} * m.wind AND s.{SUN} < {DEFAULT_SHARE} * m.sun
), first AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM low b WHERE b.city_id = low.city_id AND b.day = low.day - 1) AS begins FROM low
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY city_id ORDER BY day) AS spell FROM first
)
SELECT city_id, min(day) AS start_day, max(day) AS end_day, count(*) AS days, avg({WIND}) AS {WIND}, avg({SUN}) AS {SUN}
FROM numbered GROUP BY city_id, spell
"""
