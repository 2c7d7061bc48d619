"""Nearest-neighbour joins: a search of the surrounding cells, then a descent for points that lie farther off.

Planar search: the right side is binned in square cells of side ``h``; each
left point looks at its 3 x 3 block of cells. Any right point outside the
block is at least ``h`` away, so a best distance strictly below ``h`` is
final, ties included. The spherical variant starts with a radius join the
same way.

Points that are still open descend through a hierarchy of occupied cells, each
holding the bounds of its points. At every level a point keeps only the cells
that can hold its nearest neighbour, which are few however far away it lies.
So the pairs to compare grow with the open points, not with the right side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.geo import chord_for_radius, haversine_m, planar_distance, unit_vector
from heliogrid.operators.radius import radius_join
from heliogrid.operators.sizing import MAX_BROADCAST_ROWS, bounded_broadcast, cut_lineage

# Cells of one level that lie side by side in a cell of the next.
_BRANCH = 4
# Cell side for a right side whose extent says nothing.
_WIDEST_CELL = 800.0
_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _start_cell(right: DataFrame, rx: str, ry: str) -> float:
    """A first cell side holding a few right points on average, from the side's extent."""
    stats = right.agg(
        F.count("*").alias("n"),
        (F.max(rx) - F.min(rx)).alias("w"),
        (F.max(ry) - F.min(ry)).alias("h"),
    ).first()
    n = stats["n"] or 0
    if n == 0:
        return _WIDEST_CELL
    area = max(stats["w"] or 0.0, 1e-6) * max(stats["h"] or 0.0, 1e-6)
    return min(max(2.0 * math.sqrt(area / n), 1e-6), _WIDEST_CELL)


def _cell(coordinates: list[Column], side: float) -> Column:
    return F.struct(*[F.floor(c / side).alias(f"i{k}") for k, c in enumerate(coordinates)])


def nearest_candidates(left: DataFrame, right: DataFrame, left_at: list[Column], right_at: list[Column],
                       side: float) -> DataFrame:
    """Pairs of left and right rows that hold every nearest pair, ties included, and few others.

    ``left_at`` and ``right_at`` are the coordinates, in any number of dimensions; none may be null.
    ``side`` is that of the smallest cells. Left rows must be distinct, and column names must not clash.
    """
    dims = range(len(left_at))
    placed = right.withColumn("_cell", _cell(right_at, side))
    bounds = [f(c).alias(f"_{name}{k}") for k, c in enumerate(right_at) for name, f in (("lo", F.min), ("hi", F.max))]
    level = cut_lineage(placed.groupBy("_cell").agg(*bounds))
    n_cells, *widths = level.agg(F.count("*"), *[F.max(f"_hi{k}") - F.min(f"_lo{k}") for k in dims]).first()
    if not n_cells:
        return left.join(right, F.lit(False))

    levels = []
    while True:
        level = level.withColumn("_parent", _cell([F.col(f"_cell.i{k}") for k in dims], _BRANCH))
        levels.append(level)
        side *= _BRANCH
        if side >= max(widths):
            break
        level = level.groupBy(F.col("_parent").alias("_cell")).agg(
            *[f(f"_{name}{k}").alias(f"_{name}{k}") for k in dims for name, f in (("lo", F.min), ("hi", F.max))])

    # cells as wide as the whole side: two in each dimension at most
    top = [F.struct(*[F.lit(i).cast("long").alias(f"i{k}") for k, i in enumerate(r["_parent"])])
           for r in levels[-1].select("_parent").distinct().collect()]
    own = left.columns
    at = [f"_at{k}" for k in dims]
    open_cells = left.select("*", *[c.alias(a) for c, a in zip(left_at, at, strict=True)]).select(
        "*", F.explode(F.array(*top)).alias("_parent"))
    for level in reversed(levels):
        level = F.broadcast(level) if n_cells <= MAX_BROADCAST_ROWS else bounded_broadcast(level)
        outside, far, gain = [], [], []
        for k, a in enumerate(at):
            below, above = F.col(f"_lo{k}") - F.col(a), F.col(a) - F.col(f"_hi{k}")
            to_low, to_high = below * below, above * above
            beside = F.greatest(below, above, F.lit(0.0))
            outside.append(beside * beside)
            far.append(F.greatest(to_low, to_high))
            gain.append(F.greatest(to_low, to_high) - F.least(to_low, to_high))
        # every side of the bounds touches a point, so one lies no farther than the far end of the nearest side
        reach = sum(far[1:], far[0]) - (F.greatest(*gain) if len(gain) > 1 else gain[0])
        found = open_cells.join(level, "_parent").select(
            *own, *at, F.struct("_cell", sum(outside[1:], outside[0]).alias("least")).alias("_found"), reach.alias("_reach"))
        found = found.groupBy(*own, *at).agg(F.collect_list("_found").alias("_found"), F.min("_reach").alias("_reach"))
        # the margin covers rounding
        near = F.filter("_found", lambda f: f["least"] <= F.col("_reach") * (1 + 1e-9) + 1e-15)
        open_cells = found.select(*own, *at, F.explode(near).alias("_found")).select(*own, *at, F.col("_found._cell").alias("_parent"))
    return open_cells.select(*own, F.col("_parent").alias("_cell")).join(placed, "_cell").drop("_cell")


def _nearest_of(candidates: DataFrame, keys: list[str], distance_col: str, accept: Column | None = None) -> DataFrame:
    """The candidates at each key's smallest distance, for keys whose smallest distance ``_best`` is acceptable."""
    best = candidates.groupBy(*keys).agg(F.min(distance_col).alias("_best"))
    if accept is not None:
        best = best.where(accept)
    return candidates.join(best, keys).where(F.col(distance_col) == F.col("_best")).drop("_best")


def nearest_planar(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    lx: str,
    ly: str,
    rx: str,
    ry: str,
    distance_col: str = "distance",
    max_distance: float | None = None,
    start_cell: float | None = None,
) -> DataFrame:
    """For each distinct left key, every right row at the smallest planar distance.

    ``left`` must be unique on ``left_keys`` and carry ``lx``/``ly``; column
    names of the two sides must not clash. Rows with NULL coordinates get no
    match. With ``max_distance``, left rows whose nearest right row is farther
    get no row.
    """
    columns = list(dict.fromkeys([*left_keys, lx, ly]))
    left = left.where(F.col(lx).isNotNull() & F.col(ly).isNotNull()).select(*columns)
    right = right.where(F.col(rx).isNotNull() & F.col(ry).isNotNull())
    h = start_cell if start_cell is not None else _start_cell(right, rx, ry)
    distance = planar_distance(lx, ly, rx, ry).alias(distance_col)
    within = F.lit(True) if max_distance is None else F.col("_best") <= F.lit(float(max_distance))

    r = right.select("*", F.floor(F.col(rx) / h).alias("_cx"), F.floor(F.col(ry) / h).alias("_cy"))
    offsets = F.array(*[F.array(F.lit(dx), F.lit(dy)) for dx, dy in _OFFSETS])
    probe = left.select("*", F.explode(offsets).alias("_off")).select(
        *columns,
        (F.floor(F.col(lx) / h) + F.col("_off")[0]).alias("_cx"),
        (F.floor(F.col(ly) / h) + F.col("_off")[1]).alias("_cy"),
    )
    around = probe.join(r, ["_cx", "_cy"]).select("*", distance).drop("_cx", "_cy")
    if max_distance is not None and max_distance < h:
        return _nearest_of(around, left_keys, distance_col, within)

    settled = cut_lineage(_nearest_of(around, left_keys, distance_col, F.col("_best") < F.lit(h)))
    still_open = cut_lineage(left.join(settled.select(*left_keys).distinct(), left_keys, "left_anti").select(*columns))
    if still_open.isEmpty():
        return settled
    farther = nearest_candidates(still_open, right, [F.col(lx), F.col(ly)], [F.col(rx), F.col(ry)], h)
    return settled.unionByName(_nearest_of(farther.select("*", distance), left_keys, distance_col, within))


def nearest_on_sphere(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    lx: str,
    ly: str,
    rx: str,
    ry: str,
    start_radius_m: float,
    distance_col: str = "distance_m",
) -> DataFrame:
    """For each distinct left key, the smallest great-circle distance to any right point.

    A left point with any match in a radius join of ``start_radius_m`` has its true nearest among those matches;
    the others descend through cells of unit vectors, whose straight-line distances have the same order. Returns
    ``left_keys`` plus ``distance_col``; left rows with no right point at all get no row.
    """
    radius = max(float(start_radius_m), 1.0)
    columns = list(dict.fromkeys([*left_keys, lx, ly]))
    points = left.where(F.col(lx).isNotNull() & F.col(ly).isNotNull()).select(*columns)
    right = right.where(F.col(rx).isNotNull() & F.col(ry).isNotNull()).select(rx, ry)
    nearest = F.min(distance_col).alias(distance_col)
    settled = cut_lineage(radius_join(right, points, radius, rx, ry, lx, ly, distance_col).groupBy(*left_keys).agg(nearest))
    still_open = cut_lineage(points.join(settled.select(*left_keys), left_keys, "left_anti").select(*columns))
    if still_open.isEmpty():
        return settled
    farther = nearest_candidates(still_open, right, unit_vector(lx, ly), unit_vector(rx, ry), chord_for_radius(radius))
    distance = haversine_m(lx, ly, rx, ry).alias(distance_col)
    return settled.unionByName(farther.select(*left_keys, distance).groupBy(*left_keys).agg(nearest))
