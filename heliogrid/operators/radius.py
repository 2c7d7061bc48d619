"""Radius join on the sphere as an equi-join on 3-D buckets.

Each point becomes a unit vector and falls in a cube of side equal to the
chord of the radius (slightly padded). Two points within the radius differ by
at most one chord on every axis, so their cubes are neighbours: expanding one
side to its 27 neighbouring cubes and equi-joining on the cube finds every
pair exactly once, with no special case at the poles or the antimeridian. The
exact great-circle filter then runs on the candidates only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.geo import chord_for_radius, haversine_m, unit_vector

_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))


def bucket_side(radius_m: float) -> float:
    """Cube side for a radius: its chord with a small pad, never zero, at most 2."""
    return min(chord_for_radius(radius_m) * (1.0 + 1e-9) + 1e-9, 2.0)


def _with_bucket(df: DataFrame, lon: str, lat: str, side: float, prefix: str) -> DataFrame:
    vec = unit_vector(lon, lat)
    return df.select(
        "*",
        *[F.floor(v / F.lit(side)).alias(f"{prefix}{axis}") for v, axis in zip(vec, "xyz")],
    )


def radius_join(
    points: DataFrame,
    centers: DataFrame,
    radius_m: float,
    point_lon: str = "lon",
    point_lat: str = "lat",
    center_lon: str = "center_lon",
    center_lat: str = "center_lat",
    distance_col: str = "distance_m",
) -> DataFrame:
    """Every (point, center) pair at most ``radius_m`` metres apart, with the distance.

    Column names of the two sides must not clash. ``centers`` is the side
    expanded 27-fold, so pass the smaller one there. Rows with NULL
    coordinates match nothing.
    """
    side = bucket_side(radius_m)
    p = _with_bucket(
        points.where(F.col(point_lon).isNotNull() & F.col(point_lat).isNotNull()),
        point_lon, point_lat, side, "_pb",
    )
    c = _with_bucket(
        centers.where(F.col(center_lon).isNotNull() & F.col(center_lat).isNotNull()),
        center_lon, center_lat, side, "_cb",
    )
    offsets = F.array(*[F.array(*[F.lit(d) for d in o]) for o in _NEIGHBOURS])
    c = c.select("*", F.explode(offsets).alias("_off")).select(
        *[x for x in c.columns if not x.startswith("_cb")],
        *[(F.col(f"_cb{axis}") + F.col("_off")[i]).alias(f"_pb{axis}") for i, axis in enumerate("xyz")],
    )
    joined = p.join(c, ["_pbx", "_pby", "_pbz"])
    dist = haversine_m(F.col(center_lon), F.col(center_lat), F.col(point_lon), F.col(point_lat))
    return (
        joined.select("*", dist.alias(distance_col))
        .where(F.col(distance_col) <= F.lit(float(radius_m)))
        .drop("_pbx", "_pby", "_pbz")
    )
