"""Scalar expressions: distances, point encodings, keys, calendar helpers and NaN handling."""

from __future__ import annotations

import datetime as dt
import json
import struct

import pytest
from pyspark.sql import functions as F

from heliogrid.functions.calendar import day_range, month_name, month_start
from heliogrid.functions.geo import geog_point, haversine_m, point_geojson, point_wkb, point_wkt
from heliogrid.functions.keys import nan_to_null, reading_key
from heliogrid.plans.grid import nonzero_rows
from heliogrid.plans.profile import describe_frame


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ((0.0, 0.0), (1.0, 0.0), 111195.08),
        ((179.9, 0.0), (-180.0, 0.0), 11119.51),  # across the antimeridian
        ((0.0, 89.9), (180.0, 89.9), 22239.02),  # over the pole
        ((0.0, 0.0), (0.5, 0.5), 78626.30),  # a city at a 1-degree cell corner
    ],
)
def test_great_circle_distance(spark, a, b, expected):
    d = _one(spark, haversine_m("x1", "y1", "x2", "y2"), "x1 double, y1 double, x2 double, y2 double", (*a, *b))
    assert d == pytest.approx(expected, abs=0.01)


def test_point_is_longitude_first_and_null_safe(spark):
    df = spark.createDataFrame([(-74.5, 4.5), (None, 1.0)], "lng double, lat double")
    rows = df.select(geog_point("lng", "lat").alias("p")).collect()
    assert (rows[0]["p"]["lon"], rows[0]["p"]["lat"]) == (-74.5, 4.5)
    assert rows[1]["p"] is None


def test_latitude_out_of_range_fails(spark):
    df = spark.createDataFrame([(0.0, 91.0)], "lng double, lat double")
    with pytest.raises(Exception, match="latitude out of range"):
        df.select(geog_point("lng", "lat")).collect()


def test_wkb_matches_the_documented_bytes(spark):
    df = spark.createDataFrame([(-74.5, 4.5), (12.3456789, -0.0), (None, 2.0)], "lng double, lat double")
    rows = df.select(point_wkb("lng", "lat").alias("w")).collect()
    assert bytes(rows[0]["w"]).hex() == "01010000000000000000a052c00000000000001240"
    assert bytes(rows[1]["w"]) == struct.pack("<BIdd", 1, 1, 12.3456789, -0.0)
    assert rows[2]["w"] is None


def test_geojson_parses_to_a_point(spark):
    df = spark.createDataFrame([(-74.5, 4.5)], "lng double, lat double")
    text = df.select(point_geojson("lng", "lat").alias("g")).first()["g"]
    assert json.loads(text) == {"type": "Point", "coordinates": [-74.5, 4.5]}


@pytest.mark.parametrize(
    "lng,lat,expected",
    [(-74.5, 4.5, "POINT (-74.5 4.5)"), (45.0, 0.0001, "POINT (45 0.0001)"), (17.4241, -45.1, "POINT (17.4241 -45.1)"),
     (123.456789012, 1e-7, "POINT (123.456789012 0.0000001)")],
)
def test_wkt_uses_plain_shortest_numbers(spark, lng, lat, expected):
    assert _one(spark, point_wkt("lng", "lat"), "lng double, lat double", (lng, lat)) == expected


def test_reading_key_is_md5_of_text_parts(spark):
    import hashlib

    key = _one(spark, reading_key(), "lon double, lat double, time timestamp",
               (17.5, 45.0, dt.datetime(2022, 1, 1)))
    assert key == hashlib.md5(b"17.5-45.0-2022-01-01 00:00:00").hexdigest()


def test_month_name_and_start(spark):
    row = spark.createDataFrame([(dt.datetime(2023, 2, 14, 0, 0),)], "t timestamp").select(
        month_name("t").alias("m"), month_start("t").alias("s")
    ).first()
    assert row["m"] == "February" and row["s"] == dt.date(2023, 2, 1)


def test_day_range_is_inclusive_and_empty_when_reversed(spark):
    assert [r["day"] for r in day_range(spark, "2022-01-02", "2022-01-05").collect()] == [
        dt.date(2022, 1, 2), dt.date(2022, 1, 3), dt.date(2022, 1, 4), dt.date(2022, 1, 5)]
    assert day_range(spark, "2022-01-05", "2022-01-02").count() == 0


def test_nan_becomes_null_so_averages_skip_it(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "v double")
    assert df.select(F.avg(nan_to_null("v"))).first()[0] == 2.0


def test_nonzero_keeps_missing_values_and_treats_negative_zero_as_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1), 1.0, 2.0, v) for v in (0.0, None, 1.0, -0.0, float("nan"))],
        "time timestamp, lat double, lon double, P double",
    )
    values = [r["value"] for r in nonzero_rows(df, "P").collect()]
    assert len(values) == 3 and 1.0 in values and None in values


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "m double")
    row = describe_frame(df, ["m"]).first()
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)
    assert row["count"] == 4 and row["std"] == pytest.approx(1.2909944, abs=1e-6)


def test_describe_of_an_empty_metric_is_null_but_count(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "m double")
    row = describe_frame(df, ["m"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["p50"] is None and row["std"] is None


def test_exact_quantiles_equal_numpy_on_uneven_groups(spark):
    import random

    import numpy as np

    from heliogrid.operators.quantiles import exact_quantiles

    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 30))) for g in ("a", "b") for _ in range(rng.randint(1, 400))]
    rows += [("c", 5.0), ("d", None)]
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", probs).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)
    assert not any(k[0] == "d" for k in got)
