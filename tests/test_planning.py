"""Lulls of sun and wind, web-map tiles, and requests to repeat."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from heliogrid.plans import lulls, requests, tiles
from heliogrid.sources.store import read_current
from tests.oracle import assert_same

CASES = [
    ("renewable_lulls", lulls.renewable_lulls, lulls.RENEWABLE_LULLS_SQL),
    ("map_tiles", tiles.map_tiles, tiles.MAP_TILES_SQL),
    ("point_request_plan", requests.point_request_plan, requests.POINT_REQUEST_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, name, query, sql, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} copy of the tables")
    assert_same(query(spark, base), base, sql)


def test_spells_end_at_missing_days_but_not_at_months(spark):
    low, high = (1.0, 10.0), (9.0, 300.0)
    values = {"2022-01-30": low, "2022-01-31": low, "2022-02-01": low, "2022-02-02": (1.0, None), "2022-02-03": low,
              "2022-02-05": low, **{f"2022-03-{d:02}": high for d in range(1, 20)}}
    rows = [(1, dt.datetime.fromisoformat(d), *v) for d, v in values.items()]
    daily = spark.createDataFrame(rows, f"city_id long, time timestamp, {lulls.WIND} double, {lulls.SUN} double")
    got = sorted((str(r["start_day"]), str(r["end_day"]), r["days"]) for r in lulls.low_spells(daily).collect())
    assert got == [("2022-01-30", "2022-02-01", 3), ("2022-02-03", "2022-02-03", 1), ("2022-02-05", "2022-02-05", 1)]


def test_tiles_at_the_edges(spark):
    points = [(-180.0, 90.0), (179.99, -90.0), (0.0, 0.0), (-0.1, 0.1)]
    x, y = tiles.tile_of("lon", "lat", 2)
    got = spark.createDataFrame(points, "lon double, lat double").select(x, y).collect()
    assert [tuple(r) for r in got] == [(0, 0), (3, 3), (2, 2), (1, 1)]


def test_one_area_leaves_the_rest_unread(spark, sf001, scratch):
    layer = tiles.map_tiles(spark, sf001, root=scratch)
    tile = layer.where("zoom = 6").select("x", "y").first()
    path = f"{scratch}/map_tiles"
    area = tiles.read_tiles(spark, path, 6, range(tile["x"], tile["x"] + 1), range(tile["y"], tile["y"] + 1))
    assert area.count() == layer.where(F.expr(f"zoom = 6 AND x = {tile['x']} AND y = {tile['y']}")).count() > 0
    files = area.select(F.input_file_name()).distinct().count()
    assert files == 1 < read_current(spark, path).select(F.input_file_name()).distinct().count()
    filters = area._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "zoom" in filters and "area" in filters


def test_requests_are_counted_once_per_run(spark):
    def ask(number, first, last, status=500, parameters="T2M;;WS10M;T2M"):
        return number, 1.0, 2.0, parameters, first, last, "utc", status, None

    rows = [ask(1, "20220101", "20220110"), ask(2, "20220103", "20220104"), ask(3, "20220104", "20220120"),
            ask(4, "20220201", "20220202", 429, "T2M"), ask(5, "20220301", "20220302", 422), ask(6, "20220302", "20220301"),
            ask(7, "20220231", "20220301"), ask(8, "2022031", "20220401")]
    # the one reply holds a single hour, without a value
    body = '{"properties": {"parameter": {"T2M": {"2022010500": -999.0}}}}'
    rows.append((9, 1.0, 2.0, "T2M", "20220105", "20220105", "utc", 200, body))
    ddl = ("request_id long, latitude double, longitude double, parameters string, start_date string, end_date string, "
           "time_standard string, status int, body string")
    got = {(r["parameter"], str(r["start_day"]), str(r["end_day"]), r["requests"])
           for r in requests.open_ranges(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {("T2M", "2022-01-01", "2022-01-04", 3), ("T2M", "2022-01-06", "2022-01-20", 2),
                   ("T2M", "2022-02-01", "2022-02-02", 1), ("WS10M", "2022-01-01", "2022-01-20", 3)}
