"""Spatial operators against brute force: radius join, nearest search, components."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from heliogrid.operators.components import components
from heliogrid.operators.nearest import nearest_candidates, nearest_on_sphere, nearest_planar
from heliogrid.operators.radius import radius_join
from heliogrid.functions.geo import EARTH_RADIUS_M


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(a, 1.0)))


def _random_points(rng, n):
    pts = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(n)]
    # points at the poles and on both sides of the antimeridian
    pts += [(0.0, 90.0), (123.0, 90.0), (0.0, -90.0), (179.99, 10.0), (-179.99, 10.0), (180.0, 0.0), (-180.0, 0.0)]
    return pts


@pytest.mark.parametrize("radius", [0.0, 1_000.0, 50_000.0, 700_000.0, 5_000_000.0, 25_000_000.0])
def test_radius_join_equals_brute_force(spark, radius):
    rng = random.Random(int(radius) + 7)
    pts = _random_points(rng, 120)
    ctr = _random_points(rng, 40) + [pts[0], pts[-1]]
    points = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid int, lon double, lat double")
    centers = spark.createDataFrame([(j, x, y) for j, (x, y) in enumerate(ctr)], "cid int, center_lon double, center_lat double")
    got = {(r["pid"], r["cid"]) for r in radius_join(points, centers, radius).collect()}
    want = {(i, j) for i, p in enumerate(pts) for j, c in enumerate(ctr) if _hav(c[0], c[1], p[0], p[1]) <= radius}
    assert got == want
    assert radius_join(points, centers, radius).count() == len(want)  # each pair exactly once


def test_radius_join_plan_is_an_equi_join(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "lon double, lat double")
    centers = spark.createDataFrame([(1, 1.0, 2.0)], "cid int, center_lon double, center_lat double")
    plan = radius_join(points, centers, 50_000.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _brute_nearest(left, right):
    out = set()
    for i, (x, y) in left.items():
        ds = {j: math.sqrt((x - a) * (x - a) + (y - b) * (y - b)) for j, (a, b) in right.items()}
        best = min(ds.values())
        out |= {(i, j) for j, d in ds.items() if d == best}
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_planar_equals_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    # coarse coordinates make exact distance ties common
    left = {i: (float(rng.randint(-180, 179)), float(rng.randint(-90, 90))) for i in range(150)}
    right = {j: (float(rng.randint(-180, 179)), float(rng.randint(-90, 90))) for j in range(30)}
    right[99] = (-180.0, -90.0)
    l_df = spark.createDataFrame([(i, x, y) for i, (x, y) in left.items()], "pid int, x double, y double")
    r_df = spark.createDataFrame([(j, x, y) for j, (x, y) in right.items()], "rid int, rx double, ry double")
    got = {(r["pid"], r["rid"]) for r in nearest_planar(l_df, r_df, ["pid"], "x", "y", "rx", "ry").collect()}
    assert got == _brute_nearest(left, right)


@pytest.mark.parametrize("regular", [True, False])
def test_far_points_meet_few_candidates(spark, regular):
    rng = random.Random(8)
    right = [(j / 2.0, k / 2.0) if regular else (rng.uniform(0, 50), rng.uniform(0, 50)) for j in range(100) for k in range(100)]
    left = [(rng.uniform(-180, -60), rng.uniform(-90, 90)) for _ in range(200)]
    l_df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(left)], "pid int, x double, y double")
    r_df = spark.createDataFrame([(j, x, y) for j, (x, y) in enumerate(right)], "rid int, rx double, ry double")
    pairs = nearest_candidates(l_df, r_df, [F.col("x"), F.col("y")], [F.col("rx"), F.col("ry")], 1.0).collect()
    found = {}
    for r in pairs:
        found.setdefault(r["pid"], set()).add(r["rid"])
    assert all(j in found[i] for i, j in _brute_nearest(dict(enumerate(left)), dict(enumerate(right))))
    assert len(pairs) < 40 * len(left)  # of 10,000 right points for each


def test_nearest_without_right_points(spark):
    l_df = spark.createDataFrame([(0, 0.0, 0.0)], "pid int, x double, y double")
    r_df = spark.createDataFrame([], "rid int, rx double, ry double")
    assert nearest_planar(l_df, r_df, ["pid"], "x", "y", "rx", "ry").isEmpty()
    assert nearest_on_sphere(l_df, r_df, ["pid"], "x", "y", "rx", "ry", 1000.0).isEmpty()


def test_nearest_keeps_both_tied_points_and_respects_max_distance(spark):
    l_df = spark.createDataFrame([(0, 0.0, 0.0), (1, 50.0, 50.0)], "pid int, x double, y double")
    r_df = spark.createDataFrame([(10, 1.0, 0.0), (11, -1.0, 0.0)], "rid int, rx double, ry double")
    got = {(r["pid"], r["rid"]) for r in nearest_planar(l_df, r_df, ["pid"], "x", "y", "rx", "ry").collect()}
    assert {(0, 10), (0, 11)} <= got and len([g for g in got if g[0] == 1]) == 1
    capped = nearest_planar(l_df, r_df, ["pid"], "x", "y", "rx", "ry", max_distance=5.0).collect()
    assert {(r["pid"], r["rid"]) for r in capped} == {(0, 10), (0, 11)}


def test_planar_and_spherical_nearest_differ_at_high_latitude(spark):
    l_df = spark.createDataFrame([(0, 0.0, 60.0)], "pid int, x double, y double")
    r_df = spark.createDataFrame([(1, 0.8, 60.0), (2, 0.0, 60.5)], "rid int, rx double, ry double")
    planar = nearest_planar(l_df, r_df, ["pid"], "x", "y", "rx", "ry").first()
    assert planar["rid"] == 2
    sphere = nearest_on_sphere(l_df, r_df.where("rid = 1"), ["pid"], "x", "y", "rx", "ry", 1000.0).first()
    other = nearest_on_sphere(l_df, r_df.where("rid = 2"), ["pid"], "x", "y", "rx", "ry", 1000.0).first()
    assert sphere["distance_m"] == pytest.approx(44478, abs=1) and other["distance_m"] == pytest.approx(55598, abs=1)


def test_nearest_on_sphere_equals_brute_force(spark):
    rng = random.Random(5)
    left = _random_points(rng, 60)
    right = [(rng.uniform(-20, 20), rng.uniform(-20, 20)) for _ in range(25)]
    l_df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(left)], "pid int, x double, y double")
    r_df = spark.createDataFrame(right, "rx double, ry double")
    got = {r["pid"]: r["distance_m"] for r in nearest_on_sphere(l_df, r_df, ["pid"], "x", "y", "rx", "ry", 50_000.0).collect()}
    for i, (x, y) in enumerate(left):
        assert got[i] == pytest.approx(min(_hav(x, y, a, b) for a, b in right), rel=1e-9)


def test_closest_point_sample(spark):
    from heliogrid.plans.nearest import closest_point_frame

    zones = [(0, 50.6373473, 3.075029928, "A"), (1, 50.63740441, 3.075068636, "A"), (2, 50.63744285, 3.074951754, "A"),
             (3, 50.63737839, 3.074913884, "A"), (4, 50.6376054, 3.0750528, "B"), (5, 50.6375896, 3.0751209, "B"),
             (6, 50.6374239, 3.0750246, "B"), (7, 50.6374404, 3.0749554, "B")]
    points = spark.createDataFrame(zones, "point_id long, lat double, lon double, zone string")
    probes = spark.createDataFrame([(1, 50.6375524099, 3.07507914474), (2, 50.6375714407, 3.07508201591), (3, None, 1.0)],
                                   "probe_id long, lat double, lon double")
    got = {r["probe_id"]: r["point_id"] for r in closest_point_frame(probes, points).collect()}
    assert got == {1: 5, 2: 5}


def test_closest_point_tie_goes_to_the_earliest_listed(spark):
    from heliogrid.plans.nearest import closest_point_frame

    points = spark.createDataFrame([(7, 0.0, 1.0, "x"), (3, 0.0, -1.0, "y")], "point_id long, lat double, lon double, zone string")
    probes = spark.createDataFrame([(1, 0.0, 0.0)], "probe_id long, lat double, lon double")
    assert closest_point_frame(probes, points).first()["point_id"] == 3


def test_components_equal_union_find(spark):
    rng = random.Random(11)
    members = list(range(200))
    edges = [(rng.randrange(200), rng.randrange(60)) for _ in range(150)]
    parent = {m: m for m in members}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_hub = {}
    for m, h in edges:
        by_hub.setdefault(h, []).append(m)
    for ms in by_hub.values():
        for m in ms[1:]:
            ra, rb = find(ms[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for m in members:
        groups.setdefault(find(m), []).append(m)
    want = {m: min(g) for g in groups.values() for m in g}
    m_df = spark.createDataFrame([(m,) for m in members], "member long")
    e_df = spark.createDataFrame(edges, "member long, hub long")
    got = {r["member"]: r["group_id"] for r in components(m_df, e_df, "member", "hub").collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    order = list(range(500))
    random.Random(5).shuffle(order)
    edges = [(m, hub) for hub, pair in enumerate(zip(order, order[1:], strict=False)) for m in pair]
    members = spark.createDataFrame([(m,) for m in [*order, 900]], "member long")
    got = components(members, spark.createDataFrame(edges, "member long, hub long"), "member", "hub").collect()
    assert {r["group_id"] for r in got if r["member"] < 500} == {0}
    assert [r["group_id"] for r in got if r["member"] == 900] == [900]
