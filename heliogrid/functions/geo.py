"""Point geometry as Column expressions.

Points are ``struct<lon: double, lat: double>``, always longitude first.
Distances are either great-circle metres on a sphere or planar degrees.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.schemas import POINT

# Mean Earth radius in metres, the sphere used for every great-circle distance.
EARTH_RADIUS_M = 6371008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geog_point(lon, lat) -> Column:
    """Point from longitude and latitude.

    NULL in either gives NULL. A latitude beyond +/-90 fails the job, as a
    geography constructor does; a longitude outside [-180, 180] is wrapped.
    """
    lon, lat = _col(lon), _col(lat)
    wrapped = F.when((lon >= -180.0) & (lon <= 180.0), lon).otherwise(
        F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    )
    checked = F.when(F.abs(lat) <= 90.0, lat).otherwise(
        F.raise_error(F.concat(F.lit("latitude out of range: "), lat.cast("string")))
    )
    return F.when(lon.isNull() | lat.isNull(), F.lit(None).cast(POINT)).otherwise(
        F.struct(wrapped.cast("double").alias("lon"), checked.cast("double").alias("lat"))
    )


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres; longitudes wrap across +/-180 by construction."""
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dlat = F.sin((phi2 - phi1) / 2.0)
    half_dlon = F.sin(F.radians(lon2 - lon1) / 2.0)
    a = half_dlat * half_dlat + F.cos(phi1) * F.cos(phi2) * half_dlon * half_dlon
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def within_distance(lon1, lat1, lon2, lat2, radius_m: float) -> Column:
    """True when the great-circle distance is at most ``radius_m`` (boundary included)."""
    return haversine_m(lon1, lat1, lon2, lat2) <= F.lit(float(radius_m))


def planar_distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance in degrees, with no wrap across +/-180."""
    dx = _col(x1) - _col(x2)
    dy = _col(y1) - _col(y2)
    return F.sqrt(dx * dx + dy * dy)


def unit_vector(lon, lat) -> list[Column]:
    """3-D unit vector (x, y, z) of a point on the sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def chord_for_radius(radius_m: float) -> float:
    """Straight-line distance between two unit-sphere points ``radius_m`` apart."""
    angle = min(max(float(radius_m), 0.0), math.pi * EARTH_RADIUS_M) / EARTH_RADIUS_M
    return 2.0 * math.sin(angle / 2.0)


def point_geojson(lon, lat) -> Column:
    """GeoJSON text of a point: ``{"type":"Point","coordinates":[lon,lat]}``."""
    p = geog_point(lon, lat)
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(F.struct(F.lit("Point").alias("type"), F.array(p["lon"], p["lat"]).alias("coordinates")))
    )


@F.pandas_udf(T.BinaryType())
def _wkb_point(lon: pd.Series, lat: pd.Series) -> pd.Series:
    n = len(lon)
    buf = np.zeros((n, 21), dtype=np.uint8)
    buf[:, 0] = 1  # little-endian byte order marker
    buf[:, 1:5] = np.frombuffer(np.array([1], dtype="<u4").tobytes(), dtype=np.uint8)  # geometry type 1: point
    buf[:, 5:13] = lon.to_numpy(dtype="<f8", na_value=np.nan).view(np.uint8).reshape(n, 8)
    buf[:, 13:21] = lat.to_numpy(dtype="<f8", na_value=np.nan).view(np.uint8).reshape(n, 8)
    missing = (lon.isna() | lat.isna()).to_numpy()
    return pd.Series([None if missing[i] else bytes(buf[i]) for i in range(n)], dtype=object)


def point_wkb(lon, lat) -> Column:
    """21-byte little-endian well-known-binary point, longitude first."""
    return _wkb_point(_col(lon).cast("double"), _col(lat).cast("double"))


@F.pandas_udf(T.StringType())
def _positional_text(x: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(v) else np.format_float_positional(float(v), unique=True, trim="-") for v in x],
        dtype=object,
    )


def plain_number_text(c) -> Column:
    """Shortest decimal text of a double with no exponent and no trailing ``.0``."""
    return _positional_text(_col(c).cast("double"))


def point_wkt(lon, lat) -> Column:
    """Well-known text ``POINT (lon lat)``, numbers in shortest plain decimal form."""
    return F.concat(F.lit("POINT ("), plain_number_text(lon), F.lit(" "), plain_number_text(lat), F.lit(")"))
