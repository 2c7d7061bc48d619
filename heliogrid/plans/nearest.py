"""Nearest-neighbour queries: grid points to cities, probes to labelled points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.operators.nearest import nearest_planar
from heliogrid.session import prepare
from heliogrid.sources.tables import read_cities, read_grid, read_table


def nearest_city_frame(grid: DataFrame, cities: DataFrame, max_distance: float | None = None) -> DataFrame:
    """Each distinct grid point with its nearest cities by planar degrees, all ties kept."""
    left = grid.select("lon", "lat").distinct()
    right = cities.select(
        F.col("id").alias("city_id"), "city", F.col("lng").alias("c_lon"), F.col("lat").alias("c_lat")
    )
    hits = nearest_planar(left, right, ["lon", "lat"], "lon", "lat", "c_lon", "c_lat", max_distance=max_distance)
    return hits.select("lon", "lat", "city_id", "city", "distance")


def nearest_join(spark: SparkSession, base_dir: str, max_distance: float | None = None) -> DataFrame:
    """Give each geos grid point its nearest city (planar degrees, no wrap), keeping ties."""
    prepare(spark)
    return nearest_city_frame(read_grid(spark, base_dir, schemas.GEOS), read_cities(spark, base_dir), max_distance)


def distinct_city_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct city names nearest to some grid point; a NULL name counts once."""
    return nearest_join(spark, base_dir).select("city").distinct().agg(F.count(F.lit(1)).alias("cities"))


def closest_point_frame(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Each probe with non-NULL coordinates and its single nearest point; ties go to the smallest id."""
    left = probes.select("probe_id", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    right = points.select("point_id", F.col("lon").alias("z_lon"), F.col("lat").alias("z_lat"))
    hits = nearest_planar(left, right, ["probe_id"], "p_lon", "p_lat", "z_lon", "z_lat")
    return hits.groupBy("probe_id").agg(
        F.min("point_id").alias("point_id"), F.min("distance").alias("distance")
    )


def closest_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each probe, the nearest labelled point by planar degrees, the earliest listed on a tie."""
    prepare(spark)
    return closest_point_frame(read_table(spark, base_dir, "probe_points"), read_table(spark, base_dir, "zone_points"))


def closest_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each probe with the zone found by looking up its nearest point's coordinates.

    Among labelled points at exactly those coordinates the earliest listed
    wins; a missing label gives a NULL zone rather than an error.
    """
    prepare(spark)
    points = read_table(spark, base_dir, "zone_points")
    nearest = closest_point_frame(read_table(spark, base_dir, "probe_points"), points)
    located = nearest.join(points.select("point_id", "lat", "lon"), "point_id")
    labels = points.groupBy("lat", "lon").agg(F.min(F.struct("point_id", "zone"))["zone"].alias("zone"))
    return located.join(labels, ["lat", "lon"]).select("probe_id", "zone")


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, brute force).

NEAREST_JOIN_SQL = """
WITH p AS (SELECT DISTINCT lon, lat FROM geos_grid),
d AS (
  SELECT p.lon, p.lat, c.id AS city_id, c.city,
         sqrt((p.lon - c.lng) * (p.lon - c.lng) + (p.lat - c.lat) * (p.lat - c.lat)) AS distance
  FROM p, world_cities c
)
SELECT lon, lat, city_id, city, distance FROM d
QUALIFY distance = min(distance) OVER (PARTITION BY lon, lat)
"""

DISTINCT_CITY_COUNT_SQL = f"""
WITH n AS ({NEAREST_JOIN_SQL})
SELECT count(*) AS cities FROM (SELECT DISTINCT city FROM n)
"""

CLOSEST_POINT_SQL = """
WITH d AS (
  SELECT p.probe_id, z.point_id,
         sqrt((p.lat - z.lat) * (p.lat - z.lat) + (p.lon - z.lon) * (p.lon - z.lon)) AS distance
  FROM probe_points p, zone_points z
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
)
SELECT probe_id, point_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY distance, point_id) = 1
"""

CLOSEST_ZONE_SQL = f"""
WITH cp AS ({CLOSEST_POINT_SQL}),
loc AS (SELECT cp.probe_id, z.lat, z.lon FROM cp JOIN zone_points z ON z.point_id = cp.point_id),
lab AS (
  SELECT lat, lon, zone FROM zone_points
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY point_id) = 1
)
SELECT loc.probe_id, lab.zone FROM loc JOIN lab ON loc.lat = lab.lat AND loc.lon = lab.lon
"""
