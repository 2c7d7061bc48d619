"""Semantics of the city models and the monthly model on small built inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from heliogrid.plans.models import both_models, city_frame, monthly_by_city_year_from_models, monthly_from_models

CITY_DDL = ("id bigint, city string, city_ascii string, lat double, lng double, country string, iso2 string, "
            "iso3 string, admin_name string, capital string, population double")
GEOS_DDL = ("time timestamp, lat double, lon double, T2M double, T10M double, WS2M double, WS10M double, "
            "PRECTOTCORR double")
FLUX_DDL = ("time timestamp, lat double, lon double, TOA_SW_DWN double, CLRSKY_SFC_LW_DWN double, "
            "ALLSKY_SFC_LW_DWN double, CLRSKY_SFC_SW_DWN double, ALLSKY_SFC_SW_DWN double")
D1, D2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)


def _city(i, name, lat, lng, country="C"):
    return (i, name, name, lat, lng, country, "NA", "NNN", None, None, 100.0)


def _geos(day, lat, lon, celsius):
    return (day, lat, lon, celsius + 273.15, 0.0, 1.0, 1.0, 0.0)


def _flux(day, lat, lon, lw=300.0):
    return (day, lat, lon, 1.0, 1.0, lw, 1.0, 1.0)


def _monthly(spark, cities, geos, flux, radius=50_000.0):
    c = city_frame(spark.createDataFrame(cities, CITY_DDL))
    g, f = both_models(c, spark.createDataFrame(geos, GEOS_DDL), spark.createDataFrame(flux, FLUX_DDL), radius)
    return c, g, f


def test_each_side_is_weighted_by_the_other_sides_row_count(spark):
    cities = [_city(1, "A", 0.0, 0.0)]
    geos = [_geos(D1, 0.0, 0.0, 10.0), _geos(D2, 0.0, 0.0, 20.0)]
    flux = [_flux(D1, 0.1, 0.1), _flux(D2, 0.1, 0.1), _flux(D2, -0.1, 0.1), _flux(D2, 0.1, -0.1)]
    c, g, f = _monthly(spark, cities, geos, flux)
    row = monthly_from_models(g, f, c).first()
    assert row["monthly_average_temperature"] == pytest.approx(17.5)


def test_same_named_cities_and_years_merge_with_the_smallest_country(spark):
    cities = [_city(1, "Twin", 0.0, 0.0, "Zed"), _city(2, "Twin", 10.0, 10.0, "Bee")]
    days = [dt.datetime(2022, 1, 5), dt.datetime(2023, 1, 5)]
    geos = [_geos(d, la, lo, 5.0) for d in days for la, lo in ((0.0, 0.0), (10.0, 10.0))]
    flux = [_flux(d, la, lo) for d in days for la, lo in ((0.0, 0.0), (10.0, 10.0))]
    c, g, f = _monthly(spark, cities, geos, flux)
    rows = monthly_from_models(g, f, c).collect()
    assert len(rows) == 1 and rows[0]["month_name"] == "January" and rows[0]["country"] == "Bee"
    by_id = monthly_by_city_year_from_models(g, f, c).collect()
    assert len(by_id) == 4 and {r["joined_rows"] for r in by_id} == {1}


def test_a_city_between_flux_cells_gets_no_irradiance(spark):
    cities = [_city(1, "Gap", 0.0, 0.0)]
    flux = [_flux(D1, la, lo) for la in (-0.5, 0.5) for lo in (-0.5, 0.5)]
    for radius in (50_000.0, 70_000.0):
        _, _, f = _monthly(spark, cities, [_geos(D1, 0.0, 0.0, 1.0)], flux, radius)
        assert f.count() == 0
    _, _, f = _monthly(spark, cities, [_geos(D1, 0.0, 0.0, 1.0)], flux, 80_000.0)
    assert f.count() == 4


def test_repeated_readings_give_repeated_model_rows_and_nan_is_null(spark):
    cities = [_city(1, "A", 0.0, 0.0)]
    geos = [_geos(D1, 0.0, 0.0, 1.0), _geos(D1, 0.0, 0.0, 1.0), (D1, 0.0, 0.0, float("nan"), 1.0, 1.0, 1.0, 0.0)]
    c, g, f = _monthly(spark, cities, geos, [_flux(D1, 0.0, 0.0)])
    rows = g.collect()
    assert len(rows) == 3 and sum(r["T2M_CELCIUS"] is None for r in rows) == 1
    assert len({r["GEO_ID"] for r in rows}) == 1


def test_limit_keeps_the_smallest_ids(spark):
    cities = [_city(i, f"c{i}", 0.0, 0.0) for i in (5, 3, 9)]
    c = city_frame(spark.createDataFrame(cities, CITY_DDL), limit=2)
    assert sorted(r["city_id"] for r in c.collect()) == [3, 5]
