"""Shared fragments of the plain-SQL statements of the city models.

These statements state each result directly: a brute-force distance filter
between every city and every reading, and the full fan-out join of the two
city models. They run on DuckDB over the input tables registered as views,
and tests compare the Spark plans with them.
"""

from __future__ import annotations


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle metres on the 6,371,008.8 m sphere, the same formula as the Spark expression."""
    return (
        f"(2.0 * 6371008.8 * asin(sqrt(least("
        f"sin((radians({lat2}) - radians({lat1})) / 2.0) * sin((radians({lat2}) - radians({lat1})) / 2.0)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * sin(radians({lon2} - {lon1}) / 2.0) * sin(radians({lon2} - {lon1}) / 2.0), 1.0))))"
    )


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def reading_key_sql(alias: str) -> str:
    return (
        f"md5(concat_ws('-', {alias}.lon::varchar, {alias}.lat::varchar, "
        f"strftime({alias}.time, '%Y-%m-%d %H:%M:%S')))"
    )


def flux_model_sql(radius: float = 50000.0) -> str:
    d = haversine_sql("c.lng", "c.lat", "r.lon", "r.lat")
    return f"""
SELECT c.id AS city_id, c.city AS city_name, c.city_ascii, c.country, c.population,
       {{'lon': c.lng, 'lat': c.lat}} AS city_coords,
       {reading_key_sql('r')} AS GEO_ID,
       r.time::timestamp AS time,
       {nan_null('r.TOA_SW_DWN')} AS TOA_SW_DWN,
       {nan_null('r.CLRSKY_SFC_LW_DWN')} AS CLRSKY_SFC_LW_DWN,
       {nan_null('r.ALLSKY_SFC_LW_DWN')} AS ALLSKY_SFC_LW_DWN,
       {nan_null('r.CLRSKY_SFC_SW_DWN')} AS CLRSKY_SFC_SW_DWN,
       {nan_null('r.ALLSKY_SFC_SW_DWN')} AS ALLSKY_SFC_SW_DWN,
       {{'lon': r.lon, 'lat': r.lat}} AS metric_coords
FROM world_cities c JOIN flux_grid r ON {d} <= {float(radius)}
"""


def geos_model_sql(radius: float = 50000.0) -> str:
    d = haversine_sql("c.lng", "c.lat", "r.lon", "r.lat")
    return f"""
SELECT c.id AS city_id, c.city AS city_name, c.city_ascii, c.country, c.population,
       {{'lon': c.lng, 'lat': c.lat}} AS city_coords,
       {reading_key_sql('r')} AS GEO_ID,
       r.time::timestamp AS time,
       {nan_null('r.T2M')} - 273.15 AS T2M_CELCIUS,
       {nan_null('r.T10M')} - 273.15 AS T10M_CELCIUS,
       {nan_null('r.WS2M')} AS WS2M,
       {nan_null('r.WS10M')} AS WS10M,
       {nan_null('r.PRECTOTCORR')} AS PRECTOTCORR,
       {{'lon': r.lon, 'lat': r.lat}} AS metric_coords
FROM world_cities c JOIN geos_grid r ON {d} <= {float(radius)}
"""


def city_time_join_sql(radius: float = 50000.0) -> str:
    return f"""
WITH g AS ({geos_model_sql(radius)}), f AS ({flux_model_sql(radius)})
SELECT g.city_id, g.city_name, g.country, g.time, g.GEO_ID AS geos_key, f.GEO_ID AS flux_key,
       g.T2M_CELCIUS, g.WS2M, g.PRECTOTCORR, f.ALLSKY_SFC_LW_DWN, f.ALLSKY_SFC_SW_DWN
FROM g JOIN f ON g.city_id = f.city_id AND g.time = f.time
"""


def city_monthly_agg_sql(radius: float = 50000.0) -> str:
    return f"""
WITH j AS ({city_time_join_sql(radius)})
SELECT city_name, strftime(time, '%B') AS month_name, min(country) AS country,
       avg(T2M_CELCIUS) AS monthly_average_temperature,
       avg(WS2M) AS monthly_average_windspeed,
       avg(PRECTOTCORR) AS monthly_average_precipitations,
       avg(ALLSKY_SFC_LW_DWN) AS mothly_average_termal_irradiance_lw,
       avg(ALLSKY_SFC_SW_DWN) AS mothly_average_termal_irradiance_sw
FROM j GROUP BY 1, 2
"""
