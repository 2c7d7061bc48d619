"""Common grid, irradiance estimates, comparison with the point service, and repairs of the readings tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.plans import nowcast, points, reconcile, world_grid
from heliogrid.sources import fetch, lake
from heliogrid.sources.readings import append_readings, read_readings, readings_rows, replace_days
from tests.oracle import assert_same

CASES = [
    ("archive_manifest", fetch.archive_manifest, fetch.ARCHIVE_MANIFEST_SQL),
    ("combined_daily_grid", world_grid.combined_daily_grid, world_grid.COMBINED_DAILY_GRID_SQL),
    ("point_grid_comparison", points.point_grid_comparison, points.POINT_GRID_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def _grid(spark, kind, rows):
    """Rows (day, lat, lon, value) with the value for every variable."""
    names = schemas.GRID_VARIABLES[kind]
    ddl = "time timestamp, lat double, lon double, " + ", ".join(f"{v} double" for v in names)
    return spark.createDataFrame([(dt.datetime.fromisoformat(d), a, o, *[v] * len(names)) for d, a, o, v in rows], ddl)


def test_common_cells_at_the_edges(spark):
    geos = _grid(spark, schemas.GEOS, [("2022-01-01", 90.0, -180.0, 1.0), ("2022-01-01", 89.5, -179.375, 3.0), ("2022-01-01", -0.5, -0.625, None)])
    flux = _grid(spark, schemas.FLUX, [("2022-01-01", 89.5, -179.5, float("nan")), ("2022-01-01", 0.5, 0.5, 5.0)])
    got = {(r["lat"], r["lon"]): r for r in world_grid.combine_grids(geos, flux).collect()}
    assert set(got) == {(89.5, -179.5), (-0.5, -0.5), (0.5, 0.5)}
    top = got[89.5, -179.5]
    assert (top["geos_rows"], top["flux_rows"], top["WS2M"], top["TOA_SW_DWN"]) == (2, 1, 2.0, None)
    assert top["T2M_CELCIUS"] == pytest.approx(2.0 - 273.15)
    assert got[0.5, 0.5]["geos_rows"] == 0 and got[0.5, 0.5]["ALLSKY_SFC_SW_DWN"] == 5.0


def test_estimates_beat_the_mean_of_past_days(spark, sf001):
    estimates = nowcast.irradiance_nowcast(spark, sf001)
    assert estimates.where("predicted IS NULL OR isnan(predicted)").isEmpty()
    flux = spark.read.parquet(f"{sf001}/flux_grid.parquet")
    value = F.when(~F.isnan(nowcast.METRIC), F.col(nowcast.METRIC))
    actual = flux.groupBy("lon", "lat", F.to_date("time").alias("day")).agg(F.avg(value).alias("actual")).where("actual IS NOT NULL")
    past = actual.select("lon", "lat", F.col("day").alias("then"), F.col("actual").alias("before"))
    between = (F.col("then") >= F.date_sub("day", 34)) & (F.col("then") <= F.date_sub("day", 5))
    rows = estimates.join(actual, ["lon", "lat", "day"]).join(past, ["lon", "lat"]).where(between)
    rows = rows.groupBy("lon", "lat", "day", "actual", "predicted").agg(F.avg("before").alias("mean"))
    ours, plain = rows.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("mean") - F.col("actual")))).first()
    assert ours < 0.92 * plain


def test_estimates_never_see_later_rows(spark, sf001):
    flux = spark.read.parquet(f"{sf001}/flux_grid.parquet")
    day = "2022-08-20"
    changed = flux.withColumn(nowcast.METRIC, F.when(F.col("time") > "2022-08-15", F.lit(9999.0)).otherwise(F.col(nowcast.METRIC)))
    before, after = (nowcast.estimate_days(f, day, day) for f in (flux, changed))
    assert before.count() > 0 and before.exceptAll(after).isEmpty()
    allowed = flux.withColumn(nowcast.METRIC, F.when(F.col("time") == "2022-08-15", F.lit(9999.0)).otherwise(F.col(nowcast.METRIC)))
    assert not before.exceptAll(nowcast.estimate_days(allowed, day, day)).isEmpty()


def test_polar_night_and_new_points_have_estimates(spark):
    flux = _grid(spark, schemas.FLUX, [("2022-12-01", 89.5, 0.5, 0.0), ("2022-12-20", 0.5, 0.5, None)])
    got = {r["lat"]: r["predicted"] for r in nowcast.estimate_days(flux, "2022-12-21", "2022-12-21").collect()}
    assert got[89.5] == 0.0 and 150 < got[0.5] < 250


def test_ties_between_grid_points(spark):
    places = spark.createDataFrame([(0.5, 0.5)], "lat double, lon double")
    grid = spark.createDataFrame([(1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (1.0, 1.0)], "lat double, lon double")
    assert [tuple(r) for r in points.nearest_grid_points(places, grid).collect()] == [(0.5, 0.5, 0.0, 0.0)]


def test_differing_days_are_repaired_once(spark, scratch):
    days = [f"2022-03-0{k}" for k in range(1, 6)]
    geos = _grid(spark, schemas.GEOS, [(d, 44.0, 17.5 + k, None if k else 280.0) for d in days for k in range(3)] * 2)
    flux = _grid(spark, schemas.FLUX, [(days[0], 44.5, 17.5, 1.0)])
    lake.land(geos, f"{scratch}/lake", schemas.GEOS)
    lake.land(flux, f"{scratch}/lake", schemas.FLUX)
    rows, path = readings_rows(geos, schemas.GEOS), f"{scratch}/tables/geos_readings"
    day = F.to_date("time")
    append_readings(rows.where(day != days[1]), path)  # one day is missing
    append_readings(rows.where(day == days[2]), path)  # one is there twice
    # one has another row in place of a repeat: as many rows and the same distinct ones
    fourth = geos.where(day == days[3])
    once = fourth.dropDuplicates(["lon"])
    swapped = once.unionByName(fourth.where("lon = 17.5")).unionByName(once.where("lon = 18.5"))
    replace_days(spark, swapped, path, schemas.GEOS, [days[3]])
    found = {(r["kind"], str(r["day"])): (r["status"], r["lake_rows"], r["table_rows"])
             for r in reconcile.reconcile_readings(spark, f"{scratch}/lake", f"{scratch}/tables").collect()}
    assert found == {
        ("geos", days[0]): ("same", 6, 6), ("geos", days[1]): ("missing", 6, 0), ("geos", days[2]): ("differs", 6, 12),
        ("geos", days[3]): ("differs", 6, 6), ("geos", days[4]): ("same", 6, 6), ("flux", days[0]): ("missing", 1, 0),
    }
    table = read_readings(spark, path, schemas.GEOS)
    assert table.exceptAll(rows.select(table.columns)).isEmpty() and table.count() == rows.count()
    again = reconcile.reconcile_readings(spark, f"{scratch}/lake", f"{scratch}/tables")
    assert {r["status"] for r in again.collect()} == {"same"}


def test_null_places_tell_rows_apart(spark):
    ddl = "lon double, lat double, time timestamp, a double, b double"
    one, other = (spark.createDataFrame([(0.0, 0.0, dt.datetime(2022, 1, 1), *v)], ddl) for v in ((1.0, None), (None, 1.0)))
    assert reconcile.day_sums(one).first() != reconcile.day_sums(other).first()
