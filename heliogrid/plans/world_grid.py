"""Meteorology and irradiance of the whole world on one common grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.calendar import month_start
from heliogrid.functions.keys import kelvin_to_celsius, nan_to_null
from heliogrid.session import prepare, workspace
from heliogrid.sources.store import replace_table
from heliogrid.sources.tables import read_grid

KELVIN = {"T2M": "T2M_CELCIUS", "T10M": "T10M_CELCIUS"}


def cell_centre(degrees: str, largest: float | None = None) -> Column:
    """Centre of the one-degree cell that holds a coordinate; ``largest`` itself belongs to the cell below it."""
    floor = F.floor(degrees)
    return (floor if largest is None else F.least(floor, F.lit(int(largest) - 1))) + F.lit(0.5)


def combine_grids(geos: DataFrame, flux: DataFrame) -> DataFrame:
    """One row per one-degree cell and time with rows in either grid, each metric averaged over its own grid's rows.

    Both grids go through one aggregation with partial results, so a day that landed many times costs no
    more to shuffle than another.
    """
    def side(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(
            cell_centre("lat", 90).alias("lat"), cell_centre("lon").alias("lon"), "time", F.lit(kind).alias("kind"),
            *[nan_to_null(m).alias(m) for m in schemas.TABLE_METRICS[kind]])

    both = side(geos, schemas.GEOS).unionByName(side(flux, schemas.FLUX), allowMissingColumns=True)
    averages = []
    for metric in schemas.GEOS_TABLE_METRICS + schemas.FLUX_TABLE_METRICS:
        mean = F.avg(metric)
        averages.append(kelvin_to_celsius(mean).alias(KELVIN[metric]) if metric in KELVIN else mean.alias(metric))
    return both.groupBy("lat", "lon", "time").agg(
        F.count_if(F.col("kind") == schemas.GEOS).alias("geos_rows"), F.count_if(F.col("kind") == schemas.FLUX).alias("flux_rows"), *averages)


def combined_daily_grid(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the combined grid as a table partitioned by month, for maps of any metric, and return it."""
    prepare(spark)
    combined = combine_grids(read_grid(spark, base_dir, schemas.GEOS), read_grid(spark, base_dir, schemas.FLUX))
    path = f"{workspace(spark, base_dir, root)}/combined_daily_grid"
    by_month = combined.withColumn("month", month_start("time")).repartition("month", F.pmod(F.xxhash64("lat", "lon"), F.lit(8)))
    return replace_table(by_month, path, ["month"]).select(combined.columns)


COMBINED_DAILY_GRID_SQL = f"""
WITH g AS (
  SELECT least(floor(lat), 89) + 0.5 AS lat, floor(lon) + 0.5 AS lon, time, count(*) AS geos_rows,
         {", ".join(f"avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS {m}" for m in schemas.GEOS_TABLE_METRICS)}
  FROM geos_grid GROUP BY 1, 2, 3
), f AS (
  SELECT least(floor(lat), 89) + 0.5 AS lat, floor(lon) + 0.5 AS lon, time, count(*) AS flux_rows,
         {", ".join(f"avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS {m}" for m in schemas.FLUX_TABLE_METRICS)}
  FROM flux_grid GROUP BY 1, 2, 3
)
SELECT lat, lon, time, coalesce(geos_rows, 0) AS geos_rows, coalesce(flux_rows, 0) AS flux_rows,
       T2M - 273.15 AS T2M_CELCIUS, T10M - 273.15 AS T10M_CELCIUS,
       {", ".join(schemas.GEOS_TABLE_METRICS[2:] + schemas.FLUX_TABLE_METRICS)}
FROM g FULL JOIN f USING (lat, lon, time)
"""
