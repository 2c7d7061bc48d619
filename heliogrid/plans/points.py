"""Hourly point-series replies: parsed values, quarantine and daily means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.keys import kelvin_to_celsius, nan_to_null
from heliogrid.operators.nearest import nearest_planar
from heliogrid.operators.sizing import bounded_broadcast, cut_lineage
from heliogrid.session import prepare, workspace
from heliogrid.sources.point_json import VALUES_COLUMNS, parse_replies, parse_replies_keeping
from heliogrid.sources.store import replace_table
from heliogrid.sources.tables import read_grid, read_table

# Parameters of the point service that a grid holds too, by grid.
SHARED_PARAMETERS = {
    schemas.GEOS: ["T2M", "RH2M", "WS10M", "PRECTOTCORR"],
    schemas.FLUX: ["ALLSKY_SFC_LW_DWN", "ALLSKY_SFC_SW_DWN"],
}
HOURS_A_DAY = 24  # the service gives precipitation per hour, the grid per day


def point_json_scan(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Parse every reply into (request, parameter, hour) values; set bad replies aside.

    Writes the values table and the quarantine table (request id and reason)
    and returns the values table.
    """
    prepare(spark)
    values, quarantine = parse_replies(read_table(spark, base_dir, "point_responses"))
    out = workspace(spark, base_dir, root)
    replace_table(quarantine, f"{out}/point_quarantine")
    return replace_table(values.select(*VALUES_COLUMNS), f"{out}/point_values")


def daily_means_frame(values: DataFrame) -> DataFrame:
    """Daily means per location, parameter and time standard from hourly values.

    An hour returned by several requests counts once, with the value of the
    request with the largest id (NULL if that request's value is missing);
    ``max_by`` keeps this a hash aggregation with map-side partial results,
    so a location asked for very often does not gather in one task.
    ``hours`` counts hours with a value.
    """
    hourly = values.groupBy("lat", "lon", "parameter", "time_standard", "time").agg(
        F.max_by("value", "request_id").alias("value")
    )
    return hourly.groupBy("lat", "lon", "parameter", "time_standard", F.to_date("time").alias("day")).agg(
        F.count("value").alias("hours"),
        F.avg("value").alias("mean_value"),
    )


def point_daily_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean of each parameter per requested location, from all parsed hourly values."""
    prepare(spark)
    values, _ = parse_replies_keeping(read_table(spark, base_dir, "point_responses"), ["time_standard"])
    return daily_means_frame(values)


def nearest_grid_points(places: DataFrame, grid: DataFrame) -> DataFrame:
    """The grid point (grid_lat, grid_lon) nearest to each place (lat, lon); ties go to the smaller latitude, then longitude."""
    points = grid.select(F.col("lat").alias("grid_lat"), F.col("lon").alias("grid_lon")).distinct()
    found = nearest_planar(places, points, ["lat", "lon"], "lon", "lat", "grid_lon", "grid_lat")
    nearest = F.min(F.struct("grid_lat", "grid_lon")).alias("nearest")
    return found.groupBy("lat", "lon").agg(nearest).select("lat", "lon", "nearest.*")


def compare_with_grid(means: DataFrame, grid: DataFrame, kind: str) -> DataFrame:
    """Mean and mean absolute difference between daily point values and the nearest grid point's, per place and parameter.

    Only days with both values count. The grid is reduced to the points in question before its days are averaged.
    """
    names = SHARED_PARAMETERS[kind]
    value = F.when(F.col("parameter") == "PRECTOTCORR", F.col("mean_value") * HOURS_A_DAY).otherwise(F.col("mean_value"))
    wanted = means.where(F.col("parameter").isin(names) & F.col("mean_value").isNotNull())
    wanted = wanted.select("lat", "lon", "parameter", "time_standard", "day", value.alias("point_value"))
    places = cut_lineage(nearest_grid_points(wanted.select("lat", "lon").distinct(), grid))
    used = places.select(F.col("grid_lat").alias("lat"), F.col("grid_lon").alias("lon")).distinct()
    rows = grid.select("lat", "lon", "time", *names).join(bounded_broadcast(used, materialize=False), ["lat", "lon"], "left_semi")
    daily = rows.groupBy("lat", "lon", F.to_date("time").alias("day")).agg(*[F.avg(nan_to_null(n)).alias(n) for n in names])
    if "T2M" in names:
        daily = daily.withColumn("T2M", kelvin_to_celsius("T2M"))
    long = daily.unpivot(["lat", "lon", "day"], names, "parameter", "grid_value").where("grid_value IS NOT NULL")
    long = long.withColumnsRenamed({"lat": "grid_lat", "lon": "grid_lon"})
    apart = F.col("point_value") - F.col("grid_value")
    return (
        wanted.join(places, ["lat", "lon"]).join(long, ["grid_lat", "grid_lon", "parameter", "day"])
        .groupBy("lat", "lon", "parameter", "time_standard", "grid_lat", "grid_lon")
        .agg(F.count("*").alias("days"), F.avg(apart).alias("bias"), F.avg(F.abs(apart)).alias("mean_abs_diff"))
    )


def point_grid_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the point service's daily means lie from the nearest grid point's readings."""
    means = cut_lineage(point_daily_means(spark, base_dir))
    geos, flux = (compare_with_grid(means, read_grid(spark, base_dir, kind), kind) for kind in schemas.KINDS)
    return geos.unionByName(flux)


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).

POINT_JSON_SCAN_SQL = """
WITH ok AS (
  SELECT request_id, latitude, longitude, time_standard,
         json_transform(body, '{"properties": {"parameter": "MAP(VARCHAR, MAP(VARCHAR, DOUBLE))"}}') AS doc,
         coalesce(TRY_CAST(json_extract(body, '$.header.fill_value') AS DOUBLE), -999.0) AS fill
  FROM point_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
), p AS (
  SELECT request_id, latitude, longitude, time_standard, fill,
         unnest(map_entries(doc.properties.parameter), recursive := true)
  FROM ok WHERE doc.properties.parameter IS NOT NULL
), h AS (
  SELECT request_id, latitude, longitude, time_standard, fill, key AS parameter,
         unnest(map_entries(value), recursive := true)
  FROM p
)
SELECT request_id, latitude AS lat, longitude AS lon, parameter, strptime(key, '%Y%m%d%H') AS time,
       CASE WHEN value = fill THEN NULL ELSE value END AS value
FROM h
"""

POINT_DAILY_MEANS_SQL = f"""
WITH v AS (
  SELECT s.*, r.time_standard FROM ({POINT_JSON_SCAN_SQL}) s JOIN point_responses r USING (request_id)
), hourly AS (
  SELECT lat, lon, parameter, time_standard, time, arg_max(value, request_id) AS value
  FROM v GROUP BY ALL
)
SELECT lat, lon, parameter, time_standard, time::date AS day, count(value) AS hours, avg(value) AS mean_value
FROM hourly GROUP BY lat, lon, parameter, time_standard, time::date
"""


def _comparison_sql(kind: str) -> str:
    names = SHARED_PARAMETERS[kind]
    daily = ", ".join(f"avg(CASE WHEN NOT isnan({n}) THEN {n} END){' - 273.15' if n == 'T2M' else ''} AS {n}" for n in names)
    return f"""
  SELECT m.lat, m.lon, m.parameter, m.time_standard, p.grid_lat, p.grid_lon, count(*) AS days,
         avg(m.v - g.v) AS bias, avg(abs(m.v - g.v)) AS mean_abs_diff
  FROM (SELECT *, CASE WHEN parameter = 'PRECTOTCORR' THEN 24 * mean_value ELSE mean_value END AS v FROM means) m
  JOIN (
    SELECT l.lat, l.lon, g.lat AS grid_lat, g.lon AS grid_lon
    FROM (SELECT DISTINCT lat, lon FROM means) l, (SELECT DISTINCT lat, lon FROM {schemas.GRID_TABLES[kind]}) g
    QUALIFY row_number() OVER (PARTITION BY l.lat, l.lon ORDER BY sqrt((l.lat - g.lat) * (l.lat - g.lat) + (l.lon - g.lon) * (l.lon - g.lon)), g.lat, g.lon) = 1
  ) p ON p.lat = m.lat AND p.lon = m.lon
  JOIN (
    UNPIVOT (SELECT lat, lon, time::date AS day, {daily} FROM {schemas.GRID_TABLES[kind]} GROUP BY ALL)
    ON {", ".join(names)} INTO NAME parameter VALUE v
  ) g ON g.lat = p.grid_lat AND g.lon = p.grid_lon AND g.parameter = m.parameter AND g.day = m.day
  WHERE m.v IS NOT NULL
  GROUP BY ALL"""


POINT_GRID_COMPARISON_SQL = f"""
WITH means AS ({POINT_DAILY_MEANS_SQL})
{_comparison_sql(schemas.GEOS)}
UNION ALL
{_comparison_sql(schemas.FLUX)}
"""
