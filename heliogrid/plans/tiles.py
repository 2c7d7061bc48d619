"""World map layer in standard web-map tiles, so that a map loads only the area in view."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.keys import kelvin_to_celsius, nan_to_null
from heliogrid.session import prepare, workspace
from heliogrid.sources.store import read_current, replace_table
from heliogrid.sources.tables import read_grid

DEEPEST_ZOOM = 8
# The stored table is split by zoom and by the tile of this zoom that holds a row's tile.
AREA_ZOOM = 3
TILE_METRICS = {
    schemas.GEOS: ["T2M", "WS2M", "PRECTOTCORR"],
    schemas.FLUX: ["ALLSKY_SFC_LW_DWN", "ALLSKY_SFC_SW_DWN"],
}
COLUMNS = ["zoom", "x", "y", "time", "geos_rows", "flux_rows", "T2M_CELCIUS", "WS2M", "PRECTOTCORR",
           "ALLSKY_SFC_LW_DWN", "ALLSKY_SFC_SW_DWN"]


def tile_of(lon: str, lat: str, zoom: int) -> tuple[Column, Column]:
    """Tile (x from the west, y from the north) of a point in the web-map projection; the poles lie in the outermost tiles."""
    n = 1 << zoom
    slope = F.tan(F.radians(lat))
    north = F.signum(slope) * F.asinh(F.abs(slope)) / F.lit(math.pi)

    def within(c: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor(c))).cast("int")

    return within(n * (F.col(lon) + 180) / 360), within(n * (1 - north) / 2)


def tile_layers(geos: DataFrame, flux: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Row counts and averages of both grids for every tile of every zoom up to ``deepest``, and time.

    Readings are read once, into sums of the smallest tiles. The other zooms add those sums up, so every reading weighs
    the same at every zoom.
    """
    metrics = TILE_METRICS[schemas.GEOS] + TILE_METRICS[schemas.FLUX]

    def side(rows: DataFrame, kind: str) -> DataFrame:
        x, y = tile_of("lon", "lat", deepest)
        return rows.select(x.alias("x"), y.alias("y"), "time", F.lit(kind).alias("kind"),
                           *[nan_to_null(m).alias(m) for m in TILE_METRICS[kind]])

    both = side(geos, schemas.GEOS).unionByName(side(flux, schemas.FLUX), allowMissingColumns=True)
    counts = [F.count_if(F.col("kind") == kind).alias(f"{kind}_n") for kind in schemas.KINDS]
    smallest = both.groupBy("x", "y", "time").agg(
        *counts, *[F.sum(m).alias(m) for m in metrics], *[F.count(m).alias(f"{m}_n") for m in metrics])

    width = F.pow(F.lit(2), F.lit(deepest) - F.col("zoom"))
    zooms = smallest.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in range(deepest + 1)])))
    layers = zooms.withColumns({c: F.floor(F.col(c) / width).cast("int") for c in ("x", "y")}).groupBy("zoom", "x", "y", "time")
    sums = [f"{kind}_n" for kind in schemas.KINDS] + metrics + [f"{m}_n" for m in metrics]
    mean = {m: F.try_divide(m, f"{m}_n") for m in metrics}
    return layers.agg(*[F.sum(c).alias(c) for c in sums]).select(
        "zoom", "x", "y", "time", F.col(f"{schemas.GEOS}_n").alias("geos_rows"), F.col(f"{schemas.FLUX}_n").alias("flux_rows"),
        kelvin_to_celsius(mean.pop("T2M")).alias("T2M_CELCIUS"), *[c.alias(m) for m, c in mean.items()])


def read_tiles(spark: SparkSession, path: str, zoom: int, xs: range, ys: range) -> DataFrame:
    """Tiles of one zoom in an area of a stored layer; other zooms and areas are not read."""
    shift = max(0, zoom - AREA_ZOOM)
    areas = [f"{x}-{y}" for x in sorted({x >> shift for x in xs}) for y in sorted({y >> shift for y in ys})]
    inside = F.col("x").between(xs[0], xs[-1]) & F.col("y").between(ys[0], ys[-1])
    return read_current(spark, path).where((F.col("zoom") == zoom) & F.col("area").isin(areas) & inside).select(*COLUMNS)


def map_tiles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the tiles of both grids as a table that :func:`read_tiles` reads by zoom and area, and return it."""
    prepare(spark)
    layers = tile_layers(read_grid(spark, base_dir, schemas.GEOS), read_grid(spark, base_dir, schemas.FLUX))
    width = F.pow(F.lit(2), F.greatest(F.lit(0), F.col("zoom") - AREA_ZOOM))
    area = F.concat_ws("-", *[F.floor(F.col(c) / width) for c in ("x", "y")])
    placed = layers.withColumn("area", area).repartition("zoom", "area").sortWithinPartitions("zoom", "area", "time", "x", "y")
    return replace_table(placed, f"{workspace(spark, base_dir, root)}/map_tiles", ["zoom", "area"]).select(*COLUMNS)


def _side_sql(kind: str) -> str:
    means = ", ".join(f"avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS {m}" for m in TILE_METRICS[kind])
    return f"""
  SELECT z::INTEGER AS zoom, greatest(0, least(2 ** z - 1, floor(2 ** z * (lon + 180) / 360)))::INTEGER AS x,
         greatest(0, least(2 ** z - 1, floor(2 ** z * (1 - asinh(tan(radians(lat))) / pi()) / 2)))::INTEGER AS y,
         time, count(*) AS n, {means}
  FROM {schemas.GRID_TABLES[kind]}, range({DEEPEST_ZOOM + 1}) zooms(z) GROUP BY ALL"""


MAP_TILES_SQL = f"""
WITH g AS ({_side_sql(schemas.GEOS)}
), f AS ({_side_sql(schemas.FLUX)}
)
SELECT zoom, x, y, time, coalesce(g.n, 0) AS geos_rows, coalesce(f.n, 0) AS flux_rows, T2M - 273.15 AS T2M_CELCIUS,
       WS2M, PRECTOTCORR, ALLSKY_SFC_LW_DWN, ALLSKY_SFC_SW_DWN
FROM g FULL JOIN f USING (zoom, x, y, time)
"""
