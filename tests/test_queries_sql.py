"""Every query with a plain-SQL statement gives the statement's rows, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from heliogrid.plans import cities, grid, models, nearest, points, profile, quality, views
from heliogrid.plans import sqltext
from tests.oracle import assert_same

CASES = [
    ("radius_join", models.radius_pairs, models.RADIUS_PAIRS_SQL),
    ("city_flux_model", models.city_flux_model, models.CITY_FLUX_MODEL_SQL),
    ("city_geos_model", models.city_geos_model, models.CITY_GEOS_MODEL_SQL),
    ("city_time_join", models.city_time_join, models.CITY_TIME_JOIN_SQL),
    ("city_monthly_agg", models.city_monthly_agg, models.CITY_MONTHLY_AGG_SQL),
    ("monthly_by_city_year", models.monthly_by_city_year, models.MONTHLY_BY_CITY_YEAR_SQL),
    ("city_lookup", cities.city_lookup, cities.CITY_LOOKUP_SQL),
    ("population_filter", cities.population_filter, cities.POPULATION_FILTER_SQL),
    ("shared_city_names", cities.shared_city_names, cities.SHARED_CITY_NAMES_SQL),
    ("point_geojson", cities.city_point_geojson, cities.POINT_GEOJSON_SQL),
    ("uncovered_cities", cities.uncovered_cities, cities.UNCOVERED_CITIES_SQL),
    ("shared_grid_points", cities.shared_grid_points, cities.SHARED_GRID_POINTS_SQL),
    ("shared_cell_city_groups", cities.shared_cell_city_groups, cities.SHARED_CELL_CITY_GROUPS_SQL),
    ("nearest_join", nearest.nearest_join, nearest.NEAREST_JOIN_SQL),
    ("distinct_city_count", nearest.distinct_city_count, nearest.DISTINCT_CITY_COUNT_SQL),
    ("closest_point", nearest.closest_point, nearest.CLOSEST_POINT_SQL),
    ("closest_zone", nearest.closest_zone, nearest.CLOSEST_ZONE_SQL),
    ("nonzero_filter", grid.nonzero_filter, grid.NONZERO_FILTER_SQL),
    ("grid_point_select", grid.grid_point_select, grid.GRID_POINT_SELECT_SQL),
    ("grid_time_slice", grid.grid_time_slice, grid.GRID_TIME_SLICE_SQL),
    ("grid_monthly_agg", grid.grid_monthly_agg, grid.GRID_MONTHLY_AGG_SQL),
    ("time_extent", grid.time_extent, grid.TIME_EXTENT_SQL),
    ("grid_dimensions", grid.grid_dimensions, grid.GRID_DIMENSIONS_SQL),
    ("readings_key_duplicates", quality.readings_key_duplicates, quality.READINGS_KEY_DUPLICATES_SQL),
    ("dedupe_readings", quality.dedupe_readings, quality.DEDUPE_READINGS_SQL),
    ("daily_coverage", quality.daily_coverage, quality.DAILY_COVERAGE_SQL),
    ("missing_days", quality.missing_days, quality.MISSING_DAYS_SQL),
    ("kind_freshness", quality.kind_freshness, quality.KIND_FRESHNESS_SQL),
    ("model_checks", quality.model_checks, quality.MODEL_CHECKS_SQL),
    ("unmatched_city_days", quality.unmatched_city_days, quality.UNMATCHED_CITY_DAYS_SQL),
    ("city_time_series", views.city_time_series, views.CITY_TIME_SERIES_SQL),
    ("top_months", views.top_months, views.TOP_MONTHS_SQL),
    ("country_map_snapshot", views.country_map_snapshot, views.COUNTRY_MAP_SNAPSHOT_SQL),
    ("city_daily_summary", views.city_daily_summary, views.CITY_DAILY_SUMMARY_SQL),
    ("describe_metrics", profile.describe_metrics, profile.DESCRIBE_METRICS_SQL),
    ("point_json_scan", points.point_json_scan, points.POINT_JSON_SCAN_SQL),
    ("point_daily_means", points.point_daily_means, points.POINT_DAILY_MEANS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


DIRTY = ["radius_join", "city_time_join", "city_monthly_agg", "monthly_by_city_year", "uncovered_cities",
         "shared_grid_points", "nearest_join", "closest_point", "closest_zone", "readings_key_duplicates",
         "dedupe_readings", "daily_coverage", "missing_days", "grid_dimensions", "point_json_scan",
         "point_daily_means", "describe_metrics", "shared_cell_city_groups", "city_daily_summary"]


DIRTY_CASES = [c for c in CASES if c[0] in DIRTY]


@pytest.mark.parametrize("name,query,sql", DIRTY_CASES, ids=[c[0] for c in DIRTY_CASES])
def test_query_matches_sql_on_dirty_tables(spark, data_root, name, query, sql):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no dirty copy of the tables")
    assert_same(query(spark, base), base, sql)


@pytest.mark.parametrize("radius", [0.0, 70_000.0])
def test_models_at_other_radii(spark, sf001, radius):
    assert_same(models.city_time_join(spark, sf001, radius=radius), sf001, sqltext.city_time_join_sql(radius))


@pytest.mark.parametrize("radius", [70_000.0, 250_000.0])
def test_monthly_model_at_other_radii(spark, sf001, scratch, radius):
    got = models.city_monthly_agg(spark, sf001, radius=radius, root=scratch)
    assert_same(got, sf001, sqltext.city_monthly_agg_sql(radius))
