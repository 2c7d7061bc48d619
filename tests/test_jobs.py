"""Load jobs: lake round trips, reruns, replace-days, backfill restarts, the cities file and fetching."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.plans import jobs
from heliogrid.sources import lake
from heliogrid.sources.fetch import fetch_files, manifest
from heliogrid.sources.readings import append_readings, read_readings, readings_rows, replace_days
from heliogrid.sources.store import read_current, replace_table

GEOS_DDL = "time timestamp, lat double, lon double, " + ", ".join(f"{v} double" for v in schemas.GEOS_VARIABLES)
FLUX_DDL = "time timestamp, lat double, lon double, " + ", ".join(f"{v} double" for v in schemas.FLUX_VARIABLES)


def _rows(day, n, value=1.0, nvars=15):
    return [(dt.datetime.combine(day, dt.time()), 44.0 + i * 0.5, 17.5, *([value] * nvars)) for i in range(n)]


def _write_sources(spark, root, kind, days_rows):
    ddl = GEOS_DDL if kind == schemas.GEOS else FLUX_DDL
    for day, rows in days_rows.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{kind}/{day:%Y}/{day:%m}/{kind}_{day:%Y%m%d}.parquet")


def _sources(spark, root):
    d1, d2, d4 = dt.date(2022, 1, 2), dt.date(2022, 1, 3), dt.date(2022, 1, 5)
    _write_sources(spark, root, schemas.GEOS, {d1: _rows(d1, 3), d2: _rows(d2, 2) * 2, d4: _rows(d4, 1)})
    _write_sources(spark, root, schemas.FLUX, {d1: _rows(d1, 2, nvars=7)})


def test_ingest_reports_missing_days_and_reruns_identically(spark, scratch):
    src, lake_root = f"{scratch}/src", f"{scratch}/lake"
    _sources(spark, src)
    first = {(r["day"], r["kind"]): (r["status"], r["rows"]) for r in
             jobs.ingest_to_lake(spark, src, lake_root, "2022-01-02", "2022-01-05").collect()}
    assert first[(dt.date(2022, 1, 2), "geos")] == ("landed", 3)
    assert first[(dt.date(2022, 1, 3), "geos")] == ("landed", 4)
    assert first[(dt.date(2022, 1, 4), "geos")] == ("missing", 0)
    assert first[(dt.date(2022, 1, 3), "flux")] == ("missing", 0)
    assert len(first) == 8
    again = {(r["day"], r["kind"]): (r["status"], r["rows"]) for r in
             jobs.ingest_to_lake(spark, src, lake_root, "2022-01-02", "2022-01-05").collect()}
    assert again == first
    assert lake.read_lake(spark, lake_root, schemas.GEOS, "2022-01-01", "2022-01-31").count() == 8
    assert jobs.ingest_to_lake(spark, src, lake_root, "2022-01-05", "2022-01-02").count() == 0


def test_lake_keeps_every_variable_and_reads_only_the_days_asked(spark, scratch):
    src, lake_root = f"{scratch}/src", f"{scratch}/lake"
    _sources(spark, src)
    jobs.ingest_to_lake(spark, src, lake_root, "2022-01-02", "2022-01-05").count()
    one_day = lake.read_lake(spark, lake_root, schemas.GEOS, "2022-01-03", "2022-01-03")
    assert one_day.count() == 4 and set(schemas.GEOS_VARIABLES) <= set(one_day.columns)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_load_from_lake_projects_and_appends(spark, scratch):
    src, lake_root, table = f"{scratch}/src", f"{scratch}/lake", f"{scratch}/geos_readings"
    _sources(spark, src)
    jobs.ingest_to_lake(spark, src, lake_root, "2022-01-02", "2022-01-05").count()
    jobs.load_from_lake(spark, lake_root, table, schemas.GEOS, "2022-01-02", "2022-01-05", report_path=f"{scratch}/absent")
    t = read_readings(spark, table, schemas.GEOS)
    assert t.count() == 8 and t.columns == [f.name for f in schemas.readings_schema(schemas.GEOS).fields]
    assert {r["day"] for r in read_current(spark, f"{scratch}/absent").collect()} == {dt.date(2022, 1, 4)}
    jobs.load_from_lake(spark, lake_root, table, schemas.GEOS, "2022-01-02", "2022-01-02")
    assert read_readings(spark, table, schemas.GEOS).count() == 11


def test_replace_days_keeps_other_days_and_is_idempotent(spark, scratch):
    table = f"{scratch}/t"
    d = [dt.date(2022, 7, 13), dt.date(2022, 7, 14), dt.date(2022, 8, 1)]
    base = spark.createDataFrame(_rows(d[0], 2) + _rows(d[1], 3) + _rows(d[2], 1), GEOS_DDL)
    append_readings(readings_rows(base, schemas.GEOS), table)
    batch = spark.createDataFrame(_rows(d[1], 1, value=9.0), GEOS_DDL)
    for _ in range(2):
        replace_days(spark, batch, table, schemas.GEOS, [d[1], d[2]])
        rows = read_readings(spark, table, schemas.GEOS).collect()
        by_day = {}
        for r in rows:
            by_day.setdefault(r["time"].date(), []).append(r["T2M"])
        assert by_day == {d[0]: [1.0, 1.0], d[1]: [9.0]}  # August emptied, July 13 kept


def test_replaced_partitions_are_not_read_and_results_in_use_stay(spark, scratch):
    table, day = f"{scratch}/t", dt.date(2022, 7, 14)
    append_readings(readings_rows(spark.createDataFrame(_rows(day, 3), GEOS_DDL), schemas.GEOS), table)
    before = read_readings(spark, table, schemas.GEOS)
    replace_days(spark, spark.createDataFrame(_rows(day, 1, value=9.0), GEOS_DDL), table, schemas.GEOS, [day])
    assert before.count() == 3
    after = read_readings(spark, table, schemas.GEOS)
    assert after.select(F.input_file_name()).distinct().count() == after.count() == 1
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "load" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    # rows that arrive for the day later are added to it
    append_readings(readings_rows(spark.createDataFrame(_rows(day, 2), GEOS_DDL), schemas.GEOS), table)
    assert read_readings(spark, table, schemas.GEOS).count() == 3


def test_backfill_resumes_after_a_stop_without_duplicates(spark, scratch, monkeypatch):
    src = f"{scratch}/src"
    d1, d2 = dt.date(2022, 1, 30), dt.date(2022, 2, 2)
    _write_sources(spark, src, schemas.GEOS, {d1: _rows(d1, 2), d2: _rows(d2, 3)})
    calls = {"n": 0}
    real = jobs.replace_days

    def stop_on_second_chunk(*args, **kwargs):
        calls["n"] += 1
        out = real(*args, **kwargs)
        if calls["n"] == 2:
            raise RuntimeError("stopped")
        return out

    monkeypatch.setattr(jobs, "replace_days", stop_on_second_chunk)
    with pytest.raises(RuntimeError):
        jobs.direct_backfill(spark, src, f"{scratch}/lake", f"{scratch}/tables", "2022-01-30", "2022-02-02",
                             months_per_chunk=1)
    monkeypatch.setattr(jobs, "replace_days", real)
    status = jobs.direct_backfill(spark, src, f"{scratch}/lake", f"{scratch}/tables", "2022-01-30", "2022-02-02",
                                  months_per_chunk=1)
    got = {(r["day"], r["kind"]): (r["status"], r["lake_rows"], r["table_rows"]) for r in status.collect()}
    assert got[(d1, "geos")] == ("loaded", 2, 2) and got[(d2, "geos")] == ("loaded", 3, 3)
    assert got[(dt.date(2022, 1, 31), "geos")] == ("missing", 0, 0)
    assert read_readings(spark, f"{scratch}/tables/geos_readings", schemas.GEOS).count() == 5


def test_cities_file_round_trip_keeps_odd_text(spark, scratch):
    path = f"{scratch}/cities.csv"
    # made-up cities for the test, with the awkward cases of real lists
    text = (
        "city,city_ascii,lat,lng,country,iso2,iso3,admin_name,capital,population,id\n"
        "Bogotá,Bogota,4.5,-74.5,Colombia,CO,COL,,primary,7000000,10\n"
        "\"Rílen, Bel\",\"Rilen, Bel\",45.0,17.0001,Namibia,NA,NAM,Khomas,,,11\n"
        "\"Le \"\"Ospe Gha\"\"\",Le Ospe Gha ,-0.0001,123.456789012,Fenloea,FE,FEN,Some,admin,12.0,12\n"
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = {r["id"]: r for r in jobs.load_cities(spark, path, f"{scratch}/cities").collect()}
    assert rows[10]["city"] == "Bogotá" and rows[10]["admin_name"] is None and rows[10]["GEO_ID"] == 0
    assert rows[11]["city"] == "Rílen, Bel" and rows[11]["iso2"] == "NA" and rows[11]["population"] is None
    assert rows[12]["city"] == 'Le "Ospe Gha"' and rows[12]["city_ascii"] == "Le Ospe Gha " and rows[12]["GEO_ID"] == 2
    assert rows[10]["COORDS"] == "POINT (-74.5 4.5)" and rows[12]["COORDS"] == "POINT (123.456789012 -0.0001)"


def test_fetch_reports_missing_and_failed_days(spark, scratch):
    # made-up source: an in-memory fetcher stands in for the remote service
    def fetcher(url):
        if url.endswith("20220102.nc"):
            return 200, b"abc"
        if url.endswith("20220103.nc"):
            raise OSError("timed out")
        return 404, b""

    files = manifest(spark, "https://example.invalid/{kind}/{year}/{month}/{kind}_{ymd}.nc", "2022-01-02", "2022-01-04",
                     kinds=["geos"])
    got = {r["day"]: r for r in fetch_files(spark, files, f"{scratch}/landing", fetcher=fetcher).collect()}
    assert got[dt.date(2022, 1, 2)]["status"] == "fetched" and got[dt.date(2022, 1, 2)]["bytes"] == 3
    assert got[dt.date(2022, 1, 3)]["status"] == "failed" and got[dt.date(2022, 1, 4)]["status"] == "missing"
    assert open(got[dt.date(2022, 1, 2)]["path"], "rb").read() == b"abc"
    assert got[dt.date(2022, 1, 2)]["url"] == "https://example.invalid/geos/2022/01/geos_20220102.nc"


def test_daily_refresh_tolerates_a_lagging_kind(spark, scratch, sf0001):
    src = f"{scratch}/src"
    _sources(spark, src)
    cities = spark.read.parquet(os.path.join(sf0001, "world_cities.parquet"))
    out = {r["kind"]: r for r in jobs.daily_refresh(spark, src, f"{scratch}/lake", f"{scratch}/tables", cities,
                                                     run_date="2022-01-03").collect()}
    assert out["geos"]["status"] == "loaded" and out["geos"]["rows"] == 4
    assert out["flux"]["status"] == "missing" and out["flux"]["rows"] == 0
    again = jobs.daily_refresh(spark, src, f"{scratch}/lake", f"{scratch}/tables", cities, run_date="2022-01-03")
    assert {r["kind"]: r["rows"] for r in again.collect()} == {"geos": 4, "flux": 0}
    assert os.path.isdir(f"{scratch}/tables/city_monthly_agg")


def test_a_day_in_several_files_with_a_further_variable_lands_once_and_whole(spark, scratch):
    day = dt.date(2022, 1, 2)
    frame = spark.createDataFrame(_rows(day, 6), GEOS_DDL).selectExpr("*", "lat * 2 AS CLOUD_AMT")
    frame.repartition(3).write.parquet(f"{scratch}/src/geos/day={day:%Y%m%d}")
    status = jobs.ingest_to_lake(spark, f"{scratch}/src", f"{scratch}/lake", day, day).collect()
    assert sorted((r["kind"], r["status"], r["rows"]) for r in status) == [("flux", "missing", 0), ("geos", "landed", 6)]
    landed = lake.read_lake(spark, f"{scratch}/lake", schemas.GEOS, day, day, ["CLOUD_AMT"])
    assert landed.where("CLOUD_AMT = lat * 2").count() == 6
    done = jobs.direct_backfill(spark, f"{scratch}/src", f"{scratch}/lake2", f"{scratch}/tables", day, day).collect()
    assert sorted((r["kind"], r["lake_rows"], r["table_rows"]) for r in done) == [("flux", 0, 0), ("geos", 6, 6)]


def test_a_day_is_landed_and_loaded_from_the_command_line(spark, scratch):
    from heliogrid.__main__ import main

    _sources(spark, f"{scratch}/src")
    days = {"start": "2022-01-02", "end": "2022-01-02"}
    main(["ingest_to_lake", f"{scratch}/src", "--params", json.dumps({"lake_root": f"{scratch}/lake", **days})])
    table = f"{scratch}/geos_readings"
    main(["load_from_lake", f"{scratch}/lake", "--params", json.dumps({"table_path": table, "kind": "geos", **days})])
    assert read_readings(spark, table, schemas.GEOS).count() == 3


def test_each_kind_may_have_its_own_address(spark):
    files = manifest(spark, {"geos": "https://example.invalid/a_{ymd}.nc", "flux": "https://example.invalid/b/{ymd}.nc"},
                     "2022-01-02", "2022-01-02")
    assert sorted(r["url"] for r in files.collect()) == [
        "https://example.invalid/a_20220102.nc", "https://example.invalid/b/20220102.nc"]


def test_replacing_a_table_keeps_results_in_use(spark, scratch):
    table = f"{scratch}/model"
    first = replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):  # a stop while the new version is being written
        replace_table(spark.range(5).selectExpr("1 DIV (id - 4) AS id"), table)
    assert read_current(spark, table).count() == 3
    second = replace_table(read_current(spark, table).selectExpr("id + 10 AS id"), table)  # made from the table itself
    assert {r["id"] for r in first.collect()} == {0, 1, 2} and {r["id"] for r in second.collect()} == {10, 11, 12}
    assert {r["id"] for r in read_current(spark, table).collect()} == {10, 11, 12}
