"""Streams: files landing over several runs, late days, and restarts that add nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.streaming import point_stream, readings_stream

GEOS_DDL = "time timestamp, lat double, lon double, " + ", ".join(f"{v} double" for v in schemas.GEOS_VARIABLES)
FLUX_DDL = "time timestamp, lat double, lon double, " + ", ".join(f"{v} double" for v in schemas.FLUX_VARIABLES)
CITY_DDL = ("id bigint, city string, city_ascii string, lat double, lng double, country string, iso2 string, "
            "iso3 string, admin_name string, capital string, population double")


def _geos(day, lat, t):
    return (dt.datetime(2022, 1, day), lat, 0.0, t + 273.15, *([1.0] * 14))


def _flux(day, lat, lw):
    return (dt.datetime(2022, 1, day), lat, 0.0, 1.0, 1.0, lw, 1.0, 1.0, 0.5, 1.0)


def _land(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    # each batch lands as its own file named like the table, as a landing area receives them
    import glob
    import shutil

    part = glob.glob(f"{folder}/_tmp_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_incremental_load_picks_up_late_files_and_never_doubles(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, landing, "geos_grid_1", [_geos(3, 0.0, 1.0), _geos(3, 0.5, 2.0)], GEOS_DDL)
    _land(spark, landing, "flux_grid_1", [_flux(3, 0.0, 300.0)], FLUX_DDL)
    assert readings_stream.incremental_load(spark, landing, root=out).count() == 2
    _land(spark, landing, "geos_grid_2", [_geos(1, 0.0, float("nan")), _geos(1, 0.0, float("nan"))], GEOS_DDL)
    t = readings_stream.incremental_load(spark, landing, root=out)
    assert t.count() == 4
    assert t.where(F.col("T2M").isNull()).count() == 2
    assert readings_stream.incremental_load(spark, landing, root=out).count() == 4
    assert {r["dt"] for r in t.collect()} == {dt.date(2022, 1, 1)}


def test_point_stream_quarantines_and_restarts_cleanly(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    ddl = point_stream.REPLIES_SCHEMA_DDL
    at = dt.datetime(2023, 1, 1)
    # made-up replies of the point service for the test
    good = '{"header": {"fill_value": -1.0}, "properties": {"parameter": {"T2M": {"2023010100": 1.5, "2023010101": -1.0}}}}'
    rows1 = [(1, at, 1.0, 2.0, "re", "T2M", "20230101", "20230101", "utc", 200, good),
             (2, at, 1.0, 2.0, "re", "T2M", "20230101", "20230101", "utc", 200, '{"properties": {"param'),
             (3, at, 1.0, 2.0, "re", "T2M", "20230101", "20230101", "utc", 429, '{"messages": ["slow down"]}')]
    _land(spark, landing, "point_responses_1", rows1, ddl)
    v = point_stream.point_response_stream(spark, landing, root=out)
    got = sorted((r["request_id"], r["time"], r["value"]) for r in v.collect())
    assert got == [(1, dt.datetime(2023, 1, 1, 0), 1.5), (1, dt.datetime(2023, 1, 1, 1), None)]
    _land(spark, landing, "point_responses_2", [(4, at, 1.0, 2.0, "ag", "T2M", "20230101", "20230101", "lst", 200, None)], ddl)
    point_stream.point_response_stream(spark, landing, root=out)
    v = point_stream.point_response_stream(spark, landing, root=out)
    assert v.count() == 2
    q = {r["request_id"]: r["reason"] for r in spark.read.parquet(f"{out}/streams/point_quarantine").collect()}
    assert q == {2: "invalid json", 3: "status 429", 4: "empty body"}


def test_lake_days_stream_into_the_readings_table_once(spark, scratch):
    from heliogrid.sources import lake
    from heliogrid.sources.readings import read_readings

    lake_root, table, ckpt = f"{scratch}/lake", f"{scratch}/geos_readings", f"{scratch}/ckpt"
    lake.land(spark.createDataFrame([_geos(2, 0.0, 1.0), _geos(2, 0.5, 1.0)], GEOS_DDL), lake_root, schemas.GEOS)
    readings_stream.start_readings_load(readings_stream.lake_stream(spark, lake_root, schemas.GEOS), schemas.GEOS,
                                        table, ckpt).awaitTermination()
    assert read_readings(spark, table, schemas.GEOS).count() == 2
    # a late day lands after the first load; only its rows are added
    lake.land(spark.createDataFrame([_geos(1, 0.0, 3.0)], GEOS_DDL), lake_root, schemas.GEOS)
    for _ in range(2):
        readings_stream.start_readings_load(readings_stream.lake_stream(spark, lake_root, schemas.GEOS), schemas.GEOS,
                                            table, ckpt).awaitTermination()
    rows = read_readings(spark, table, schemas.GEOS).collect()
    assert sorted(r["time"].day for r in rows) == [1, 2, 2]


def test_streams_and_batch_loads_share_a_readings_table(spark, scratch, monkeypatch):
    from heliogrid.sources import lake, readings

    lake_root, table, ckpt = f"{scratch}/lake", f"{scratch}/geos_readings", f"{scratch}/ckpt"

    def days():
        return sorted((r["time"].day, r["T2M"] - 273.15) for r in readings.read_readings(spark, table, schemas.GEOS).collect())

    def stream():
        readings_stream.start_readings_load(readings_stream.lake_stream(spark, lake_root, schemas.GEOS), schemas.GEOS,
                                            table, ckpt).awaitTermination()

    lake.land(spark.createDataFrame([_geos(2, 0.0, 0.0), _geos(3, 0.0, 0.0)], GEOS_DDL), lake_root, schemas.GEOS)
    stream()
    readings.append_readings(readings.readings_rows(spark.createDataFrame([_geos(2, 0.5, 0.0)], GEOS_DDL), schemas.GEOS), table)
    assert days() == [(2, 0.0), (2, 0.0), (3, 0.0)]
    # a stop before the new rows count leaves the old ones; running again gives the right day
    new = spark.createDataFrame([_geos(2, 0.0, 1.0)], GEOS_DDL)
    with monkeypatch.context() as m:
        m.setattr(readings, "_record", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            readings.replace_days(spark, new, table, schemas.GEOS, ["2022-01-02"])
    assert days() == [(2, 0.0), (2, 0.0), (3, 0.0)]
    for _ in range(2):
        readings.replace_days(spark, new, table, schemas.GEOS, ["2022-01-02"])
        assert days() == [(2, 1.0), (3, 0.0)]
    lake.land(spark.createDataFrame([_geos(1, 0.0, 0.0)], GEOS_DDL), lake_root, schemas.GEOS)
    stream()
    assert days() == [(1, 0.0), (2, 1.0), (3, 0.0)]
