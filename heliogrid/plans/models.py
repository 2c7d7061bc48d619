"""City models and the monthly model.

A city model holds every reading of a grid kind within a radius of each
city. Geometry does not change with time, so the spatial work runs once on
the *distinct* grid points (a few hundred thousand at most, whatever the
number of days): a bucketed radius join pairs cities with points, and the
readings then meet those pairs through an ordinary equi-join on (lon, lat).
The pairs are narrow and their count is checked before they are broadcast.

The monthly model averages over every pairing of a city-day's geos and flux
rows, so each side is weighted by the other side's row count. Instead of
building those g x f rows it reduces each side to (city, day) sums, counts
and row counts and weights the sums, which gives the same averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliogrid import schemas
from heliogrid.functions.calendar import month_name
from heliogrid.functions.geo import geog_point
from heliogrid.functions.keys import kelvin_to_celsius, nan_to_null, reading_key
from heliogrid.operators.radius import radius_join
from heliogrid.operators.sizing import bounded_broadcast
from heliogrid.plans import sqltext as _sql
from heliogrid.session import prepare, workspace
from heliogrid.sources.store import replace_table
from heliogrid.sources.tables import read_cities, read_grid

# Default join radius of the city models, in metres; the production run uses 70,000.
DEFAULT_RADIUS_M = 50_000.0

CITY_COLUMNS = ["city_id", "city_name", "city_ascii", "country", "population", "city_coords"]
FLUX_MODEL_METRICS = list(schemas.FLUX_TABLE_METRICS)
GEOS_MODEL_METRICS = ["T2M_CELCIUS", "T10M_CELCIUS", "WS2M", "WS10M", "PRECTOTCORR"]

MONTHLY_COLUMNS = [
    "city_name", "month_name", "country",
    "monthly_average_temperature", "monthly_average_windspeed", "monthly_average_precipitations",
    "mothly_average_termal_irradiance_lw", "mothly_average_termal_irradiance_sw",
]


def city_frame(cities: DataFrame, limit: int | None = None) -> DataFrame:
    """Cities renamed for the models; with ``limit`` only the ``limit`` smallest ids."""
    if limit is not None:
        cities = cities.orderBy("id").limit(int(limit))
    return cities.select(
        F.col("id").alias("city_id"),
        F.col("city").alias("city_name"),
        "city_ascii",
        "country",
        "population",
        geog_point("lng", "lat").alias("city_coords"),
        F.col("lng").alias("center_lon"),
        F.col("lat").alias("center_lat"),
    )


def grid_points(readings: DataFrame) -> DataFrame:
    """Distinct (lon, lat) of a readings frame."""
    return readings.select("lon", "lat").distinct()


def city_point_pairs(cities_f: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """(city_id, lon, lat, distance_m) for every city and grid point within the radius."""
    centers = cities_f.select("city_id", "center_lon", "center_lat")
    return radius_join(points, centers, radius_m).select("city_id", "lon", "lat", "distance_m")


def kind_pairs(cities_f: DataFrame, readings: dict[str, DataFrame], radius_m: float) -> dict[str, DataFrame]:
    """(city_id, lon, lat) pairs within the radius for each grid kind, ready to join to readings.

    The distinct points of all kinds go through one radius join; the pairs
    are materialized once, counted, and broadcast only below the bound.
    """
    points = None
    for kind, frame in readings.items():
        p = grid_points(frame).select(F.lit(kind).alias("kind"), "lon", "lat")
        points = p if points is None else points.unionByName(p)
    centers = cities_f.select("city_id", "center_lon", "center_lat")
    pairs = bounded_broadcast(radius_join(points, centers, radius_m).select("kind", "city_id", "lon", "lat"))
    return {kind: pairs.where(F.col("kind") == F.lit(kind)).drop("kind") for kind in readings}


def city_attributes(cities_f: DataFrame) -> DataFrame:
    """The model's city columns, broadcast when the city list is within the bound."""
    return bounded_broadcast(cities_f.select(*CITY_COLUMNS), materialize=False)


def _model_join(cities_f: DataFrame, readings: DataFrame, radius_m: float, pairs: DataFrame | None,
                attrs: DataFrame | None) -> DataFrame:
    """Readings joined to every city within the radius, with the city attributes and ``GEO_ID``.

    Both joins are broadcast-hash joins of the readings scan, so the readings
    are never shuffled.
    """
    if pairs is None:
        pairs = kind_pairs(cities_f, {"_": readings}, radius_m)["_"]
    if attrs is None:
        attrs = city_attributes(cities_f)
    joined = readings.join(pairs, ["lon", "lat"]).join(attrs, "city_id")
    return joined.select("*", reading_key().alias("GEO_ID"))


def flux_model_frame(cities_f: DataFrame, flux: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                     pairs: DataFrame | None = None, attrs: DataFrame | None = None) -> DataFrame:
    """City irradiance model: one row per (city, flux reading within the radius)."""
    j = _model_join(cities_f, flux, radius_m, pairs, attrs)
    return j.select(
        *CITY_COLUMNS,
        "GEO_ID",
        "time",
        *[nan_to_null(m).alias(m) for m in FLUX_MODEL_METRICS],
        geog_point("lon", "lat").alias("metric_coords"),
    )


def geos_model_frame(cities_f: DataFrame, geos: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                     pairs: DataFrame | None = None, attrs: DataFrame | None = None) -> DataFrame:
    """City meteorology model: one row per (city, geos reading within the radius), Celsius temperatures."""
    j = _model_join(cities_f, geos, radius_m, pairs, attrs)
    return j.select(
        *CITY_COLUMNS,
        "GEO_ID",
        "time",
        kelvin_to_celsius(nan_to_null("T2M")).alias("T2M_CELCIUS"),
        kelvin_to_celsius(nan_to_null("T10M")).alias("T10M_CELCIUS"),
        nan_to_null("WS2M").alias("WS2M"),
        nan_to_null("WS10M").alias("WS10M"),
        nan_to_null("PRECTOTCORR").alias("PRECTOTCORR"),
        geog_point("lon", "lat").alias("metric_coords"),
    )


def both_models(cities_f: DataFrame, geos: DataFrame, flux: DataFrame, radius_m: float) -> tuple[DataFrame, DataFrame]:
    """Both city models over one shared pair computation."""
    pairs = kind_pairs(cities_f, {schemas.GEOS: geos, schemas.FLUX: flux}, radius_m)
    attrs = city_attributes(cities_f)
    return (
        geos_model_frame(cities_f, geos, radius_m, pairs[schemas.GEOS], attrs),
        flux_model_frame(cities_f, flux, radius_m, pairs[schemas.FLUX], attrs),
    )


# (output suffix, model column) of the metrics each side contributes to the monthly model.
GEOS_SIDE = [("temperature", "T2M_CELCIUS"), ("windspeed", "WS2M"), ("precipitation", "PRECTOTCORR")]
FLUX_SIDE = [("irradiance_lw", "ALLSKY_SFC_LW_DWN"), ("irradiance_sw", "ALLSKY_SFC_SW_DWN")]


def daily_sums(model: DataFrame, side: list[tuple[str, str]], rows_col: str) -> DataFrame:
    """Reduce a city model to (city_id, time): row count, and per metric its sum and non-NULL count."""
    aggs = [F.count(F.lit(1)).alias(rows_col)]
    for name, col in side:
        aggs += [F.sum(col).alias(f"s_{name}"), F.count(col).alias(f"c_{name}")]
    return model.groupBy("city_id", "time").agg(*aggs)


def weighted_city_days(geos_model: DataFrame, flux_model: DataFrame) -> DataFrame:
    """Per joined city-day: each side's sums and counts weighted by the other side's row count.

    Summing these over any grouping of city-days and dividing gives the
    average over the fan-out join of the two models, without building it.
    """
    g = daily_sums(geos_model, GEOS_SIDE, "n_geos")
    f = daily_sums(flux_model, FLUX_SIDE, "n_flux")
    j = g.join(f, ["city_id", "time"])
    cols = [
        "city_id", "time",
        (F.col("n_geos") * F.col("n_flux")).alias("joined_rows"),
    ]
    for name, _ in GEOS_SIDE:
        cols += [(F.col(f"s_{name}") * F.col("n_flux")).alias(f"ws_{name}"),
                 (F.col(f"c_{name}") * F.col("n_flux")).alias(f"wc_{name}")]
    for name, _ in FLUX_SIDE:
        cols += [(F.col(f"s_{name}") * F.col("n_geos")).alias(f"ws_{name}"),
                 (F.col(f"c_{name}") * F.col("n_geos")).alias(f"wc_{name}")]
    return j.select(*cols)


def _weighted_avg(name: str):
    return F.try_divide(F.sum(f"ws_{name}"), F.sum(f"wc_{name}"))


def city_names(cities_f: DataFrame) -> DataFrame:
    """(city_id, city_name, country, country_rank): the rank orders countries so a numeric min finds the smallest.

    Aggregating the rank instead of the text keeps the monthly grouping a
    hash aggregation; the country set is small, so ranking it is cheap.
    """
    countries = cities_f.select("country").distinct()
    ranked = countries.select("country", F.dense_rank().over(Window.orderBy("country")).alias("country_rank"))
    named = cities_f.select("city_id", "city_name", "country").join(F.broadcast(ranked), "country", "left")
    return bounded_broadcast(named.select("city_id", "city_name", "country", "country_rank"), materialize=False)


def monthly_from_models(geos_model: DataFrame, flux_model: DataFrame, cities_f: DataFrame) -> DataFrame:
    """Monthly model by city name and month name (years and same-named cities merge)."""
    names = city_names(cities_f)
    w = weighted_city_days(geos_model, flux_model).join(names.drop("country"), "city_id")
    monthly = w.groupBy("city_name", month_name("time").alias("month_name")).agg(
        F.min("country_rank").alias("country_rank"),
        _weighted_avg("temperature").alias("monthly_average_temperature"),
        _weighted_avg("windspeed").alias("monthly_average_windspeed"),
        _weighted_avg("precipitation").alias("monthly_average_precipitations"),
        _weighted_avg("irradiance_lw").alias("mothly_average_termal_irradiance_lw"),
        _weighted_avg("irradiance_sw").alias("mothly_average_termal_irradiance_sw"),
    )
    countries = names.select("country_rank", "country").distinct()
    return monthly.join(F.broadcast(countries), "country_rank", "left").select(*MONTHLY_COLUMNS)


def monthly_by_city_year_from_models(geos_model: DataFrame, flux_model: DataFrame, cities_f: DataFrame) -> DataFrame:
    """Monthly model kept apart by city id and calendar year-month."""
    w = weighted_city_days(geos_model, flux_model)
    monthly = w.groupBy(
        "city_id", F.year("time").alias("year"), F.month("time").alias("month")
    ).agg(
        F.sum("joined_rows").alias("joined_rows"),
        _weighted_avg("temperature").alias("avg_temperature"),
        _weighted_avg("windspeed").alias("avg_windspeed"),
        _weighted_avg("precipitation").alias("avg_precipitation"),
        _weighted_avg("irradiance_lw").alias("avg_irradiance_lw"),
        _weighted_avg("irradiance_sw").alias("avg_irradiance_sw"),
    )
    return monthly.join(city_names(cities_f).drop("country_rank"), "city_id")


def city_time_join_frame(geos_model: DataFrame, flux_model: DataFrame) -> DataFrame:
    """Every pairing of a geos-model row and a flux-model row of the same city and time."""
    g = geos_model.select(
        "city_id", "city_name", "country", "time", F.col("GEO_ID").alias("geos_key"),
        "T2M_CELCIUS", "WS2M", "PRECTOTCORR",
    )
    f = flux_model.select(
        "city_id", "time", F.col("GEO_ID").alias("flux_key"), "ALLSKY_SFC_LW_DWN", "ALLSKY_SFC_SW_DWN",
    )
    return g.join(f, ["city_id", "time"]).select(
        "city_id", "city_name", "country", "time", "geos_key", "flux_key",
        "T2M_CELCIUS", "WS2M", "PRECTOTCORR", "ALLSKY_SFC_LW_DWN", "ALLSKY_SFC_SW_DWN",
    )


# ---------------------------------------------------------------------------
# Queries over a data folder.


def city_models(spark: SparkSession, base_dir: str, radius: float, limit: int | None):
    """(cities frame, geos model, flux model) of a data folder."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir), limit)
    geos, flux = both_models(cities_f, read_grid(spark, base_dir, schemas.GEOS),
                             read_grid(spark, base_dir, schemas.FLUX), radius)
    return cities_f, geos, flux


def radius_pairs(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every (kind, city, distinct grid point) within the radius, with the distance in metres."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir))
    points = None
    for kind in schemas.KINDS:
        p = grid_points(read_grid(spark, base_dir, kind)).select(F.lit(kind).alias("kind"), "lon", "lat")
        points = p if points is None else points.unionByName(p)
    centers = cities_f.select("city_id", "center_lon", "center_lat")
    return radius_join(points, centers, radius).select("kind", "city_id", "lon", "lat", "distance_m")


def city_flux_model(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M,
                    limit: int | None = None, root: str | None = None) -> DataFrame:
    """Build the city irradiance model and write it as a table, fully replaced on each run."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir), limit)
    model = flux_model_frame(cities_f, read_grid(spark, base_dir, schemas.FLUX), radius)
    return replace_table(model, f"{workspace(spark, base_dir, root)}/city_flux_model")


def city_geos_model(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M,
                    limit: int | None = None, root: str | None = None) -> DataFrame:
    """Build the city meteorology model and write it as a table, fully replaced on each run."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir), limit)
    model = geos_model_frame(cities_f, read_grid(spark, base_dir, schemas.GEOS), radius)
    return replace_table(model, f"{workspace(spark, base_dir, root)}/city_geos_model")


def city_time_join(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """The two city models joined on city and time, keeping every pairing of rows."""
    _, geos, flux = city_models(spark, base_dir, radius, None)
    return city_time_join_frame(geos, flux)


def city_monthly_agg(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M,
                     limit: int | None = None, root: str | None = None) -> DataFrame:
    """Monthly model by city name and month name, written as a table fully replaced on each run."""
    cities_f, geos, flux = city_models(spark, base_dir, radius, limit)
    monthly = monthly_from_models(geos, flux, cities_f)
    return replace_table(monthly, f"{workspace(spark, base_dir, root)}/city_monthly_agg")


def monthly_by_city_year(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Monthly averages per city id and calendar year-month, with the joined row count."""
    cities_f, geos, flux = city_models(spark, base_dir, radius, None)
    return monthly_by_city_year_from_models(geos, flux, cities_f).select(
        "city_id", "year", "month", "city_name", "country", "joined_rows",
        "avg_temperature", "avg_windspeed", "avg_precipitation", "avg_irradiance_lw", "avg_irradiance_sw",
    )


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, brute force).


RADIUS_PAIRS_SQL = f"""
WITH pts AS (
  SELECT DISTINCT 'geos' AS kind, lon, lat FROM geos_grid
  UNION ALL
  SELECT DISTINCT 'flux' AS kind, lon, lat FROM flux_grid
), d AS (
  SELECT p.kind, c.id AS city_id, p.lon, p.lat, {_sql.haversine_sql('c.lng', 'c.lat', 'p.lon', 'p.lat')} AS distance_m
  FROM world_cities c, pts p
)
SELECT kind, city_id, lon, lat, distance_m FROM d WHERE distance_m <= 50000.0
"""

CITY_FLUX_MODEL_SQL = _sql.flux_model_sql()
CITY_GEOS_MODEL_SQL = _sql.geos_model_sql()
CITY_TIME_JOIN_SQL = _sql.city_time_join_sql()

CITY_MONTHLY_AGG_SQL = _sql.city_monthly_agg_sql()

MONTHLY_BY_CITY_YEAR_SQL = f"""
WITH j AS ({_sql.city_time_join_sql()})
SELECT city_id, year(time)::INTEGER AS year, month(time)::INTEGER AS month,
       min(city_name) AS city_name, min(country) AS country, count(*) AS joined_rows,
       avg(T2M_CELCIUS) AS avg_temperature, avg(WS2M) AS avg_windspeed,
       avg(PRECTOTCORR) AS avg_precipitation, avg(ALLSKY_SFC_LW_DWN) AS avg_irradiance_lw,
       avg(ALLSKY_SFC_SW_DWN) AS avg_irradiance_sw
FROM j GROUP BY 1, 2, 3
"""
