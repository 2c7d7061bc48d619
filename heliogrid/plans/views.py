"""Dashboard views: time series, top months, map snapshot, daily summary, city pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliogrid import schemas
from heliogrid.plans import sqltext as _sql
from heliogrid.plans.cities import DEFAULT_CITY_NAME
from heliogrid.plans.models import (
    CITY_MONTHLY_AGG_SQL, DEFAULT_RADIUS_M, MONTHLY_COLUMNS, city_frame, city_models, geos_model_frame,
    monthly_from_models,
)
from heliogrid.session import prepare, workspace
from heliogrid.sources.store import replace_table
from heliogrid.sources.tables import read_cities, read_grid

MONTHLY_METRICS = MONTHLY_COLUMNS[3:]


def _ts(v):
    return F.to_timestamp(F.lit(str(v)))


def city_time_series(spark: SparkSession, base_dir: str, place_field: str = "city_name",
                     place: str = DEFAULT_CITY_NAME, start=None, end=None,
                     radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Average temperature and wind per time over the geos-model rows of a city name or country.

    The place filter is applied to the cities before the spatial join and the
    time frame to the readings scan, so only the chosen cities' points and days are read.
    """
    if place_field not in ("city_name", "country"):
        raise ValueError("place_field must be 'city_name' or 'country'")
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir)).where(F.col(place_field) == F.lit(place))
    geos = read_grid(spark, base_dir, schemas.GEOS)
    if start is not None:
        geos = geos.where(F.col("time") >= _ts(start))
    if end is not None:
        geos = geos.where(F.col("time") <= _ts(end))
    model = geos_model_frame(cities_f, geos, radius)
    return model.groupBy("time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("T2M_CELCIUS").alias("T2M_CELCIUS"),
        F.avg("WS2M").alias("WS2M"),
    )


def month_number(c) -> F.Column:
    """Calendar number (1-12) of a full English month name."""
    return F.month(F.to_date(F.concat(F.lit("2000 "), c, F.lit(" 1")), "yyyy MMMM d"))


def top_months_frame(monthly: DataFrame, metric: str, k: int) -> DataFrame:
    """Per country, the k months with the highest average of ``metric``; earlier month wins a tie."""
    per_month = (
        monthly.groupBy("country", "month_name")
        .agg(F.avg(metric).alias("value"))
        .where(F.col("value").isNotNull())
    )
    w = Window.partitionBy("country").orderBy(F.desc("value"), month_number(F.col("month_name")))
    return (
        per_month.select("country", F.row_number().over(w).alias("rank"), "month_name", "value")
        .where(F.col("rank") <= int(k))
    )


def top_months(spark: SparkSession, base_dir: str, metric: str = "monthly_average_precipitations", k: int = 3,
               radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """For every country, the top k months by a chosen monthly average."""
    if metric not in MONTHLY_METRICS:
        raise ValueError(f"metric must be one of {MONTHLY_METRICS}")
    cities_f, geos, flux = city_models(spark, base_dir, radius, None)
    return top_months_frame(monthly_from_models(geos, flux, cities_f), metric, k)


def country_map_snapshot(spark: SparkSession, base_dir: str, metric: str = "T2M_CELCIUS",
                         country: str | None = None, time=None, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Each city's point and the average of one geos-model metric at one time (default the latest).

    The latest time is found first; the snapshot then reads only that day's
    readings, so the scan skips every other day's row groups.
    """
    prepare(spark)
    cities = city_frame(read_cities(spark, base_dir))
    geos = read_grid(spark, base_dir, schemas.GEOS)
    if time is None:
        latest = geos_model_frame(cities, geos, radius).agg(F.max("time").alias("t")).first()["t"]
        if latest is None:
            return geos_model_frame(cities, geos, radius).limit(0).select(
                "city_id", "city_name", "country", F.lit(None).cast("double").alias("lon"),
                F.lit(None).cast("double").alias("lat"), "time", F.lit(None).cast("double").alias("value"),
            )
        at = F.lit(latest)
    else:
        at = _ts(time)
    chosen = cities if country is None else cities.where(F.col("country") == F.lit(country))
    model = geos_model_frame(chosen, geos.where(F.col("time") == at), radius)
    return model.groupBy("city_id").agg(
        F.min("city_name").alias("city_name"),
        F.min("country").alias("country"),
        F.min("city_coords.lon").alias("lon"),
        F.min("city_coords.lat").alias("lat"),
        F.min("time").alias("time"),
        F.avg(metric).alias("value"),
    )


def city_daily_frame(geos_model: DataFrame, flux_model: DataFrame) -> DataFrame:
    """Per city and day, each model side averaged on its own, with each side's row count."""
    g = geos_model.groupBy("city_id", "time").agg(
        F.count(F.lit(1)).alias("geos_rows"),
        F.avg("T2M_CELCIUS").alias("T2M_CELCIUS"),
        F.avg("WS2M").alias("WS2M"),
        F.avg("PRECTOTCORR").alias("PRECTOTCORR"),
    )
    f = flux_model.groupBy("city_id", "time").agg(
        F.count(F.lit(1)).alias("flux_rows"),
        F.avg("ALLSKY_SFC_LW_DWN").alias("ALLSKY_SFC_LW_DWN"),
        F.avg("ALLSKY_SFC_SW_DWN").alias("ALLSKY_SFC_SW_DWN"),
    )
    return g.join(f, ["city_id", "time"], "full_outer").select(
        "city_id", "time",
        F.coalesce("geos_rows", F.lit(0)).alias("geos_rows"),
        F.coalesce("flux_rows", F.lit(0)).alias("flux_rows"),
        "T2M_CELCIUS", "WS2M", "PRECTOTCORR", "ALLSKY_SFC_LW_DWN", "ALLSKY_SFC_SW_DWN",
    )


def city_daily_summary(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M,
                       root: str | None = None) -> DataFrame:
    """Per city and day, meteorology and irradiance averages, written as a table."""
    _, geos, flux = city_models(spark, base_dir, radius, None)
    return replace_table(city_daily_frame(geos, flux), f"{workspace(spark, base_dir, root)}/city_daily_summary")


def city_pivot(spark: SparkSession, base_dir: str, metric: str = "T2M_CELCIUS", cities: list[str] | None = None,
               radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Rows are times, columns are chosen city names, cells the average of one geos-model metric.

    Cities of the same name share a column. Without a list, the dashboard's
    default city is shown.
    """
    prepare(spark)
    cities = cities or [DEFAULT_CITY_NAME]
    cities_f = city_frame(read_cities(spark, base_dir)).where(F.col("city_name").isin(list(cities)))
    model = geos_model_frame(cities_f, read_grid(spark, base_dir, schemas.GEOS), radius)
    return model.groupBy("time").pivot("city_name", list(cities)).agg(F.avg(metric)).orderBy("time")


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, brute force).

CITY_TIME_SERIES_SQL = f"""
SELECT time, count(*) AS rows, avg(T2M_CELCIUS) AS T2M_CELCIUS, avg(WS2M) AS WS2M
FROM ({_sql.geos_model_sql()}) m WHERE city_name = 'Santa Velmíra' GROUP BY time
"""

TOP_MONTHS_SQL = f"""
WITH monthly AS ({CITY_MONTHLY_AGG_SQL}),
v AS (
  SELECT country, month_name, avg(monthly_average_precipitations) AS value
  FROM monthly GROUP BY country, month_name HAVING avg(monthly_average_precipitations) IS NOT NULL
),
r AS (
  SELECT country, row_number() OVER (
           PARTITION BY country ORDER BY value DESC, month(strptime('2000 ' || month_name || ' 1', '%Y %B %d'))
         ) AS rank, month_name, value
  FROM v
)
SELECT country, rank::INTEGER AS rank, month_name, value FROM r WHERE rank <= 3
"""

COUNTRY_MAP_SNAPSHOT_SQL = f"""
WITH m AS ({_sql.geos_model_sql()}),
t AS (SELECT max(time) AS t FROM m)
SELECT city_id, min(city_name) AS city_name, min(country) AS country, min(city_coords.lon) AS lon,
       min(city_coords.lat) AS lat, min(time) AS time, avg(T2M_CELCIUS) AS value
FROM m, t WHERE m.time = t.t GROUP BY city_id
"""

CITY_DAILY_SUMMARY_SQL = f"""
WITH g AS (
  SELECT city_id, time, count(*) AS geos_rows, avg(T2M_CELCIUS) AS T2M_CELCIUS, avg(WS2M) AS WS2M,
         avg(PRECTOTCORR) AS PRECTOTCORR
  FROM ({_sql.geos_model_sql()}) m GROUP BY city_id, time
), f AS (
  SELECT city_id, time, count(*) AS flux_rows, avg(ALLSKY_SFC_LW_DWN) AS ALLSKY_SFC_LW_DWN,
         avg(ALLSKY_SFC_SW_DWN) AS ALLSKY_SFC_SW_DWN
  FROM ({_sql.flux_model_sql()}) m GROUP BY city_id, time
)
SELECT coalesce(g.city_id, f.city_id) AS city_id, coalesce(g.time, f.time) AS time,
       coalesce(g.geos_rows, 0) AS geos_rows, coalesce(f.flux_rows, 0) AS flux_rows,
       g.T2M_CELCIUS, g.WS2M, g.PRECTOTCORR, f.ALLSKY_SFC_LW_DWN, f.ALLSKY_SFC_SW_DWN
FROM g FULL OUTER JOIN f ON g.city_id = f.city_id AND g.time = f.time
"""
