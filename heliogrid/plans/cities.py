"""City lookups, point encodings and city-to-grid coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.geo import point_geojson, point_wkb
from heliogrid.operators.components import components
from heliogrid.operators.nearest import nearest_on_sphere
from heliogrid.operators.radius import radius_join
from heliogrid.operators.sizing import bounded_broadcast
from heliogrid.plans import sqltext as _sql
from heliogrid.plans.models import DEFAULT_RADIUS_M, city_frame, city_point_pairs, grid_points
from heliogrid.session import prepare
from heliogrid.sources.tables import read_cities, read_grid

CITY_COLUMNS = [f.name for f in schemas.CITIES_SCHEMA.fields]

# Name the lookups default to: the most repeated city name of the cities list.
DEFAULT_CITY_NAME = "Santa Velmíra"


def city_lookup(spark: SparkSession, base_dir: str, name: str = DEFAULT_CITY_NAME, field: str = "city") -> DataFrame:
    """Cities whose ``city`` (or ``city_ascii``) equals ``name`` exactly: no trimming or folding."""
    if field not in ("city", "city_ascii"):
        raise ValueError("field must be 'city' or 'city_ascii'")
    return read_cities(spark, base_dir).where(F.col(field) == F.lit(name)).select(*CITY_COLUMNS)


def population_filter(spark: SparkSession, base_dir: str, threshold: float = 10_000) -> DataFrame:
    """Cities with population strictly above ``threshold``; NULL populations drop out."""
    return (
        read_cities(spark, base_dir)
        .where(F.col("population") > F.lit(float(threshold)))
        .select("id", "city", "country", "population")
    )


def shared_city_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names carried by two or more cities, which the monthly model merges into one row."""
    return (
        read_cities(spark, base_dir)
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("cities"),
            F.count_distinct("country").alias("countries"),
            F.min("id").alias("min_id"),
        )
        .where(F.col("cities") >= 2)
    )


def city_point_wkb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's location as a 21-byte well-known-binary point, longitude first."""
    return read_cities(spark, base_dir).select("id", point_wkb("lng", "lat").alias("wkb"))


def city_point_geojson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's location as GeoJSON point text, longitude first."""
    return read_cities(spark, base_dir).select("id", point_geojson("lng", "lat").alias("geojson"))


def _kind_points(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for kind in schemas.KINDS:
        p = grid_points(read_grid(spark, base_dir, kind)).select(F.lit(kind).alias("kind"), "lon", "lat")
        out = p if out is None else out.unionByName(p)
    return out


def uncovered_cities(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per kind, cities with no grid point within the radius, and how far the nearest point is."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir))
    out = None
    for kind in schemas.KINDS:
        points = grid_points(read_grid(spark, base_dir, kind))
        covered = city_point_pairs(cities_f, points, radius).select("city_id").distinct()
        lonely = cities_f.join(covered, "city_id", "left_anti").select("city_id", "center_lon", "center_lat")
        nearest = nearest_on_sphere(
            lonely, points, ["city_id"], "center_lon", "center_lat", "lon", "lat",
            start_radius_m=4.0 * max(float(radius), 1.0), distance_col="nearest_m",
        )
        names = cities_f.select("city_id", "city_name")
        part = lonely.select("city_id").join(nearest, "city_id", "left").join(names, "city_id").select(
            F.lit(kind).alias("kind"), "city_id", "city_name", "nearest_m"
        )
        out = part if out is None else out.unionByName(part)
    return out


def shared_grid_points(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Grid points within the radius of two or more cities, with the closest of them."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir))
    centers = cities_f.select("city_id", "center_lon", "center_lat")
    pairs = radius_join(_kind_points(spark, base_dir), centers, radius)
    return (
        pairs.groupBy("kind", "lon", "lat")
        .agg(
            F.count_distinct("city_id").alias("cities"),
            F.min(F.struct("distance_m", "city_id"))["city_id"].alias("nearest_city_id"),
        )
        .where(F.col("cities") >= 2)
    )


def shared_cell_city_groups(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Connected groups of cities linked by sharing a geos grid point within the radius."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir))
    points = grid_points(read_grid(spark, base_dir, schemas.GEOS))
    pairs = city_point_pairs(cities_f, points, radius).select(
        "city_id", F.struct("lon", "lat").alias("point")
    )
    labels = components(cities_f.select("city_id"), pairs, "city_id", "point")
    # one row per group: a side bounded by the city count, so a large group is never a skewed join key
    sizes = bounded_broadcast(labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    return labels.join(sizes, "group_id").select("city_id", "group_id", "group_size")


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, brute force).

CITY_LOOKUP_SQL = (
    "SELECT id, city, city_ascii, lat, lng, country, iso2, iso3, admin_name, capital, population "
    "FROM world_cities WHERE city = 'Santa Velmíra'"
)

POPULATION_FILTER_SQL = "SELECT id, city, country, population FROM world_cities WHERE population > 10000.0"

SHARED_CITY_NAMES_SQL = """
SELECT city, count(*) AS cities, count(DISTINCT country) AS countries, min(id) AS min_id
FROM world_cities GROUP BY city HAVING count(*) >= 2
"""

POINT_GEOJSON_SQL = """
SELECT id, json_object('type', 'Point', 'coordinates', json_array(lng, lat))::varchar AS geojson
FROM world_cities
"""

_PAIR_DISTANCES = f"""
  pts AS (
    SELECT DISTINCT 'geos' AS kind, lon, lat FROM geos_grid
    UNION ALL
    SELECT DISTINCT 'flux' AS kind, lon, lat FROM flux_grid
  ),
  d AS (
    SELECT p.kind, c.id AS city_id, c.city AS city_name, p.lon, p.lat,
           {_sql.haversine_sql('c.lng', 'c.lat', 'p.lon', 'p.lat')} AS distance_m
    FROM world_cities c, pts p
  )"""

UNCOVERED_CITIES_SQL = f"""
WITH {_PAIR_DISTANCES}
SELECT kind, city_id, city_name, min(distance_m) AS nearest_m
FROM d GROUP BY kind, city_id, city_name HAVING min(distance_m) > 50000.0
"""

SHARED_GRID_POINTS_SQL = f"""
WITH {_PAIR_DISTANCES},
  w AS (SELECT * FROM d WHERE distance_m <= 50000.0),
  ranked AS (
    SELECT kind, lon, lat, city_id,
           count(*) OVER (PARTITION BY kind, lon, lat) AS cities,
           row_number() OVER (PARTITION BY kind, lon, lat ORDER BY distance_m, city_id) AS rn
    FROM w
  )
SELECT kind, lon, lat, cities, city_id AS nearest_city_id FROM ranked WHERE rn = 1 AND cities >= 2
"""

SHARED_CELL_CITY_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIR_DISTANCES},
  w AS (SELECT city_id, lon, lat FROM d WHERE kind = 'geos' AND distance_m <= 50000.0),
  edges AS (SELECT a.city_id AS src, b.city_id AS dst FROM w a JOIN w b ON a.lon = b.lon AND a.lat = b.lat),
  reach(src, dst) AS (
    SELECT id, id FROM world_cities
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
  )
SELECT src AS city_id, min(dst) AS group_id, count(*) AS group_size FROM reach GROUP BY src
"""
