"""Reports without one fixed answer, checked against exact computations or their stated criteria."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.plans import grid, points, profile, quality, views
from heliogrid.plans.quality import late_days_frame
from heliogrid.sources.point_json import parse_replies
from heliogrid.sources.store import read_current
from tests.oracle import duck_rows


def test_approx_quantiles_meet_the_rank_error(spark, sf001):
    got = {r["metric"]: r for r in profile.approx_metric_quantiles(spark, sf001).collect()}
    pdf = spark.read.parquet(os.path.join(sf001, "geos_grid.parquet")).toPandas()
    for m in schemas.GEOS_VARIABLES:
        vals = pdf[m].dropna().to_numpy()
        assert got[m]["count"] == len(vals)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[m][col]
            assert (vals <= v).sum() >= (q - 0.01) * len(vals)
            assert (vals >= v).sum() >= (1 - q - 0.01) * len(vals)


def test_approx_distinct_points_within_five_percent(spark, sf001):
    got = {r["kind"]: r for r in profile.approx_distinct_grid_points(spark, sf001).collect()}
    for kind, table in schemas.GRID_TABLES.items():
        _, rows = duck_rows(sf001, f"SELECT count(DISTINCT (lon, lat)), count(DISTINCT time) FROM {table}")
        points_exact, days_exact = rows[0]
        assert abs(got[kind]["points"] - points_exact) <= 0.05 * points_exact
        assert abs(got[kind]["days"] - days_exact) <= 0.05 * days_exact


def test_column_profile_counts_present_values(spark, sf001):
    rows = {(r["table_name"], r["column_name"]): r for r in profile.column_profile(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT count(*), count(CASE WHEN NOT isnan(T2M) THEN 1 END), "
                                "count(admin_name) FROM geos_grid, (SELECT admin_name FROM world_cities LIMIT 1)")
    n = spark.read.parquet(os.path.join(sf001, "geos_grid.parquet")).count()
    assert rows[("geos_grid", "T2M")]["rows"] == n and rows[("geos_grid", "T2M")]["present"] == exact[0][1]
    assert rows[("world_cities", "id")]["data_type"] == "bigint" and rows[("point_responses", "status")]["data_type"] == "int"


def test_conform_types_maps_and_casts(spark):
    df = spark.createDataFrame([(1, True, 1.5, "x", dt.datetime(2022, 1, 1), dt.date(2022, 1, 1))],
                               "n int, b boolean, d double, s string, t timestamp, day date")
    df = df.select("*", F.struct(F.lit(1.0).alias("lon"), F.lit(2.0).alias("lat")).alias("COORDS"))
    mapping = {r["column_name"]: (r["position"], r["warehouse_type"]) for r in profile.type_map_frame(df, "t").collect()}
    assert mapping == {"n": (1, "INTEGER"), "b": (2, "BOOLEAN"), "d": (3, "FLOAT"), "s": (4, "STRING"),
                       "t": (5, "TIMESTAMP"), "day": (6, "STRING"), "COORDS": (7, "GEOGRAPHY")}
    conformed = profile.conform(df)
    assert dict(conformed.dtypes)["day"] == "string" and dict(conformed.dtypes)["n"] == "bigint"


def test_conform_types_writes_cast_tables(spark, sf001, scratch):
    rows = {(r["table_name"], r["column_name"]): r for r in profile.conform_types(spark, sf001, root=scratch).collect()}
    assert rows[("point_responses", "status")]["warehouse_type"] == "INTEGER"
    assert rows[("geos_grid", "time")]["position"] == 1 and rows[("geos_grid", "time")]["warehouse_type"] == "TIMESTAMP"
    written = read_current(spark, f"{scratch}/conformed/point_responses")
    assert dict(written.dtypes)["status"] == "bigint"
    assert written.count() == spark.read.parquet(os.path.join(sf001, "point_responses.parquet")).count()


def test_late_days_are_those_landing_after_a_later_day(spark, scratch):
    days = [1, 2, 4, 3, 5, 5, 2]
    rows = [(dt.datetime(2022, 1, d), 0.0, 0.0) for d in days]
    path = os.path.join(scratch, "landed.parquet")
    spark.createDataFrame(rows, "time timestamp, lat double, lon double").coalesce(1).write.parquet(path)
    late = {r["day"].day: r for r in late_days_frame(spark.read.parquet(path), "geos").collect()}
    assert set(late) == {3}
    assert late[3]["latest_day_before"] == dt.date(2022, 1, 4) and late[3]["days_late"] == 1


def test_model_checks_list_failing_keys(spark, sf001, scratch):
    summary = {(r["model"], r["check"]): r["failures"] for r in quality.model_checks(spark, sf001, root=scratch).collect()}
    failing = read_current(spark, f"{scratch}/model_check_failures")
    for model in ("city_flux_model", "city_geos_model"):
        assert summary[(model, "not_null")] == 0
        assert summary[(model, "unique")] == failing.where(F.col("model") == model).count() > 0


def test_point_daily_means_count_each_hour_once(spark):
    # made-up replies: two requests answer the same hour with different values; the later request wins
    body = '{"properties": {"parameter": {"T2M": {"2023010100": %s, "2023010101": 4.0}}}}'
    rows = [(1, 1.0, 2.0, "utc", 200, body % "1.0"), (2, 1.0, 2.0, "utc", 200, body % "3.0"),
            (3, 1.0, 2.0, "lst", 200, body % "-999.0")]
    replies = spark.createDataFrame(rows, "request_id long, latitude double, longitude double, time_standard string, "
                                          "status int, body string")
    values, _ = points.parse_replies_keeping(replies, ["time_standard"])
    got = {r["time_standard"]: r for r in points.daily_means_frame(values).collect()}
    assert got["utc"]["hours"] == 2 and got["utc"]["mean_value"] == pytest.approx(3.5)
    assert got["lst"]["hours"] == 1 and got["lst"]["mean_value"] == pytest.approx(4.0)


def test_grid_matrix_and_city_pivot_shapes(spark, sf001):
    m = grid.grid_matrix(spark, sf001)
    assert m.columns[0] == "lat" and m.count() > 0
    p = views.city_pivot(spark, sf001, cities=["Santa Velmíra"])
    assert p.columns == ["time", "Santa Velmíra"] and p.count() > 0


def test_time_slice_prunes_month_partitions(spark, scratch):
    from heliogrid.sources.readings import append_readings, read_readings, readings_rows

    rows = [(dt.datetime(2022, m, 15), 1.0, 2.0, *([1.0] * 15)) for m in (6, 7, 8)]
    ddl = "time timestamp, lat double, lon double, " + ", ".join(f"{v} double" for v in schemas.GEOS_VARIABLES)
    table = os.path.join(scratch, "geos_readings")
    append_readings(readings_rows(spark.createDataFrame(rows, ddl), schemas.GEOS), table)
    s, e = grid.period_bounds("2022-07")
    sliced = grid.time_slice(read_readings(spark, table, schemas.GEOS), "T2M", s, e)
    assert sliced.count() == 1
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_point_lookup_filters_reach_the_scan(spark, sf001):
    plan = grid.grid_point_select(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), EqualTo(lon,17.5), EqualTo(lat,44.5)]" in plan


def test_point_wkb_of_every_city_equals_packed_doubles(spark, sf001):
    import struct

    from heliogrid.plans.cities import city_point_wkb

    cities = {r["id"]: (r["lng"], r["lat"]) for r in spark.read.parquet(os.path.join(sf001, "world_cities.parquet")).collect()}
    rows = city_point_wkb(spark, sf001).collect()
    assert len(rows) == len(cities)
    for r in rows:
        assert bytes(r["wkb"]) == struct.pack("<BIdd", 1, 1, *cities[r["id"]])


def test_grid_matrix_cells_equal_a_pandas_pivot(spark, sf001):
    m = grid.grid_matrix(spark, sf001, variable="T2M", time="2022-07-14").toPandas().set_index("lat")
    pdf = spark.read.parquet(os.path.join(sf001, "geos_grid.parquet")).toPandas()
    day = pdf[pdf["time"] == "2022-07-14"]
    want = day.pivot_table(index="lat", columns="lon", values="T2M", aggfunc="mean")
    for lon in want.columns:
        col = str(lon)
        for lat, v in want[lon].items():
            got = m.loc[lat, col]
            assert (np.isnan(v) and (got is None or np.isnan(got))) or got == pytest.approx(v, rel=1e-12)


def test_city_pivot_cells_equal_the_model_averages(spark, sf001):
    from heliogrid.plans import sqltext

    name = "Santa Velmíra"
    p = views.city_pivot(spark, sf001, cities=[name]).toPandas()
    _, rows = duck_rows(sf001, f"SELECT time, avg(T2M_CELCIUS) FROM ({sqltext.geos_model_sql()}) m "
                               f"WHERE city_name = '{name}' GROUP BY time")
    want = {t.replace(tzinfo=None): v for t, v in rows}
    got = dict(zip(p["time"], p[name]))
    assert len(got) == len(want)
    for t, v in want.items():
        assert (v is None and np.isnan(got[t])) or got[t] == pytest.approx(v, abs=1e-9)


def test_command_line_runs_a_job_and_saves_its_rows(spark, sf0001, scratch):
    from heliogrid.__main__ import main

    out = os.path.join(scratch, "monthly")
    main(["city_monthly_agg", sf0001, "--out", out, "--params", '{"radius": 70000, "root": "%s"}' % scratch])
    saved = spark.read.parquet(out)
    assert saved.columns[:2] == ["city_name", "month_name"] and saved.count() > 0


def test_replies_with_text_after_them_or_unreadable_hours_are_set_aside(spark):
    # made-up replies, the second followed by other text and the third with a broken hour key
    good = '{"properties": {"parameter": {"T2M": {"2022010100": 1.5}}}}'
    rows = [(1, 200, good), (2, 200, good + " extra"), (3, 200, good.replace("2022010100", "20220101xx")), (4, 200, good + ", {}")]
    replies = spark.createDataFrame(rows, "request_id long, status int, body string").selectExpr(
        "*", "1.0D AS latitude", "2.0D AS longitude")
    values, quarantine = parse_replies(replies)
    assert [(r["request_id"], r["value"]) for r in values.collect()] == [(1, 1.5)]
    assert {r["request_id"]: r["reason"] for r in quarantine.collect()} == {
        2: "invalid json", 3: "unreadable hour", 4: "invalid json"}
