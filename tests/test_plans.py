"""Plan shape: no query pairs rows by a cartesian product or a nested-loop join."""

from __future__ import annotations

import pytest

from heliogrid.plans import cities, grid, models, nearest, points, profile, quality, views

QUERIES = [
    models.radius_pairs, models.city_time_join, models.monthly_by_city_year, cities.uncovered_cities,
    cities.shared_grid_points, nearest.nearest_join, nearest.closest_zone, views.city_time_series,
    views.top_months, quality.daily_coverage, quality.readings_key_duplicates, quality.unmatched_city_days,
    profile.describe_metrics, points.point_daily_means, grid.grid_monthly_agg,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_nested_loop_join(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
