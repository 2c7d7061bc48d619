"""Grid selections, extents and the per-point monthly map layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.calendar import month_start
from heliogrid.functions.keys import TIME_TEXT_FORMAT, kelvin_to_celsius, nan_to_null, value_text
from heliogrid.sources.tables import read_grid

GEOS_COLUMNS = ["time", "lat", "lon"] + schemas.GEOS_VARIABLES


def _metric(name: str) -> str:
    if name not in schemas.GEOS_VARIABLES:
        raise ValueError(f"{name!r} is not a geos_grid metric")
    return name


def nonzero_rows(grid: DataFrame, metric: str) -> DataFrame:
    """Rows whose metric is not 0 (-0.0 counts as 0); NULL and NaN are kept, values as stored."""
    return grid.where(~F.col(metric).eqNullSafe(F.lit(0.0))).select(
        "time", "lat", "lon", F.col(metric).alias("value")
    )


def nonzero_filter(spark: SparkSession, base_dir: str, metric: str = "PRECTOTCORR") -> DataFrame:
    """Geos grid rows whose chosen metric is not zero; missing values are kept."""
    return nonzero_rows(read_grid(spark, base_dir, schemas.GEOS), _metric(metric))


def grid_point_select(spark: SparkSession, base_dir: str, lon: float = 17.5, lat: float = 44.5,
                      time: str | dt.datetime | None = None) -> DataFrame:
    """All readings of one exact grid cell, optionally at one time; filters reach the Parquet scan."""
    g = read_grid(spark, base_dir, schemas.GEOS)
    cond = (F.col("lon") == F.lit(float(lon))) & (F.col("lat") == F.lit(float(lat)))
    if time is not None:
        cond = cond & (F.col("time") == F.to_timestamp(F.lit(str(time))))
    return g.where(cond).select(*GEOS_COLUMNS)


def period_bounds(period: str | None = "2022-07", start=None, end=None) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) of a month label ``yyyy-MM`` or of explicit timestamps."""
    if start is not None or end is not None:
        if start is None or end is None:
            raise ValueError("give both start and end, or a month label")
        return _ts(start), _ts(end)
    year, month = (int(x) for x in str(period).split("-"))
    first = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def _ts(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))


def time_slice(frame: DataFrame, variable: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= time < end``.

    When the frame is a month-partitioned readings table (it has ``dt``), the
    same bounds are stated on ``dt`` so only overlapping month folders are
    listed and read; on flat files the time bounds reach the Parquet scan.
    """
    cond = (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))
    if "dt" in frame.columns:
        first_month = dt.date(start.year, start.month, 1)
        cond = cond & (F.col("dt") >= F.lit(first_month)) & (F.col("dt") <= F.lit(end.date()))
    return frame.where(cond).select("time", "lat", "lon", F.col(variable).alias("value"))


def grid_time_slice(spark: SparkSession, base_dir: str, variable: str = "T2M", period: str | None = "2022-07",
                    start=None, end=None) -> DataFrame:
    """One geos variable over a period; a month label means that entire month."""
    s, e = period_bounds(period, start, end)
    return time_slice(read_grid(spark, base_dir, schemas.GEOS), _metric(variable), s, e)


def grid_monthly_frame(geos: DataFrame) -> DataFrame:
    """Per grid point and month: row count and average temperature (Celsius), wind, precipitation."""
    return geos.groupBy("lon", "lat", month_start("time").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(kelvin_to_celsius(nan_to_null("T2M"))).alias("T2M_CELCIUS"),
        F.avg(nan_to_null("WS2M")).alias("WS2M"),
        F.avg(nan_to_null("PRECTOTCORR")).alias("PRECTOTCORR"),
    )


def grid_monthly_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map layer: per geos grid point and calendar month, the row count and averages."""
    return grid_monthly_frame(read_grid(spark, base_dir, schemas.GEOS))


def time_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest reading time and row count of each grid kind."""
    out = None
    for kind in schemas.KINDS:
        part = read_grid(spark, base_dir, kind).agg(
            F.lit(kind).alias("kind"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count(F.lit(1)).alias("rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def grid_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and extent of the time, lat and lon dimensions of each grid kind."""
    out = None
    for kind in schemas.KINDS:
        g = read_grid(spark, base_dir, kind)
        stats = g.agg(
            *[F.count_distinct(d).alias(f"{d}_size") for d in ("time", "lat", "lon")],
            F.date_format(F.min("time"), TIME_TEXT_FORMAT).alias("time_first"),
            F.date_format(F.max("time"), TIME_TEXT_FORMAT).alias("time_last"),
            *[value_text(F.min(d)).alias(f"{d}_first") for d in ("lat", "lon")],
            *[value_text(F.max(d)).alias(f"{d}_last") for d in ("lat", "lon")],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(d).alias("dimension"),
                        F.col(f"{d}_size").alias("size"),
                        F.col(f"{d}_first").alias("first_value"),
                        F.col(f"{d}_last").alias("last_value"),
                    )
                    for d in ("time", "lat", "lon")
                ]
            )
        ).alias("r")
        part = stats.select(rows).select(F.lit(kind).alias("kind"), "r.*")
        out = part if out is None else out.unionByName(part)
    return out


def grid_matrix(spark: SparkSession, base_dir: str, variable: str = "T2M", time: str = "2022-01-01") -> DataFrame:
    """One variable at one time: a row per latitude and a column per longitude.

    Copies of a cell landed more than once are averaged, NaN counted as
    missing. The column list is the grid's longitudes at that time, which is
    bounded by the grid width, not by the data volume.
    """
    g = read_grid(spark, base_dir, schemas.GEOS).where(F.col("time") == F.to_timestamp(F.lit(str(time))))
    cells = g.select("lat", value_text("lon").alias("lon_text"), "lon", nan_to_null(_metric(variable)).alias("v"))
    lons = [r["lon_text"] for r in cells.select("lon", "lon_text").distinct().orderBy("lon").collect()]
    return cells.groupBy("lat").pivot("lon_text", lons).agg(F.avg("v")).orderBy("lat")


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).

_GEOS_SELECT = ", ".join(["time::timestamp AS time", "lat", "lon"] + schemas.GEOS_VARIABLES)

NONZERO_FILTER_SQL = (
    "SELECT time::timestamp AS time, lat, lon, PRECTOTCORR AS value FROM geos_grid "
    "WHERE PRECTOTCORR IS DISTINCT FROM 0.0"
)

GRID_POINT_SELECT_SQL = f"SELECT {_GEOS_SELECT} FROM geos_grid WHERE lon = 17.5 AND lat = 44.5"

GRID_TIME_SLICE_SQL = (
    "SELECT time::timestamp AS time, lat, lon, T2M AS value FROM geos_grid "
    "WHERE time >= TIMESTAMPTZ '2022-07-01 00:00:00+00' AND time < TIMESTAMPTZ '2022-08-01 00:00:00+00'"
)

GRID_MONTHLY_AGG_SQL = """
SELECT lon, lat, date_trunc('month', time)::date AS month, count(*) AS rows,
       avg(CASE WHEN isnan(T2M) THEN NULL ELSE T2M END - 273.15) AS T2M_CELCIUS,
       avg(CASE WHEN isnan(WS2M) THEN NULL ELSE WS2M END) AS WS2M,
       avg(CASE WHEN isnan(PRECTOTCORR) THEN NULL ELSE PRECTOTCORR END) AS PRECTOTCORR
FROM geos_grid GROUP BY 1, 2, 3
"""

TIME_EXTENT_SQL = """
SELECT 'geos' AS kind, min(time)::timestamp AS first_time, max(time)::timestamp AS last_time, count(*) AS rows FROM geos_grid
UNION ALL
SELECT 'flux', min(time)::timestamp, max(time)::timestamp, count(*) FROM flux_grid
"""


def _dimension_sql(kind: str, table: str) -> str:
    return f"""
SELECT '{kind}' AS kind, 'time' AS dimension, count(DISTINCT time) AS size,
       strftime(min(time), '%Y-%m-%d %H:%M:%S') AS first_value, strftime(max(time), '%Y-%m-%d %H:%M:%S') AS last_value
FROM {table}
UNION ALL
SELECT '{kind}', 'lat', count(DISTINCT lat), min(lat)::varchar, max(lat)::varchar FROM {table}
UNION ALL
SELECT '{kind}', 'lon', count(DISTINCT lon), min(lon)::varchar, max(lon)::varchar FROM {table}
"""


GRID_DIMENSIONS_SQL = _dimension_sql("geos", "geos_grid") + "UNION ALL" + _dimension_sql("flux", "flux_grid")
