"""Command line: run one job and show its result, or write it as Parquet.

    python -m heliogrid build_models /data/tables --params '{"radius": 70000, "root": "/warehouse/climate"}'
    python -m heliogrid city_monthly_agg /data/tables --out /reports/monthly
    python -m heliogrid ingest_to_lake /landing --params '{"lake_root": "/lake", "source_format": "netcdf"}'

The second argument is the job's input: the folder of tables, or for load jobs the source folder, the lake or
the cities file. ``--params`` holds the job function's other parameters, such as where it writes its tables.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from heliogrid.plans import cities, forecast, grid, jobs, models, nearest, points, profile, quality, views
from heliogrid.session import build_session, prepare
from heliogrid.sources import fetch
from heliogrid.sources.store import read_current
from heliogrid.streaming import city_tables, point_stream, readings_stream


def fetch_sources(spark: SparkSession, landing: str, template: str | dict[str, str], start: str, end: str) -> DataFrame:
    """Download the source files of a range of days, both kinds, into the landing folder."""
    prepare(spark)
    return fetch.fetch_files(spark, fetch.manifest(spark, template, start, end), landing)


def daily_refresh(spark: SparkSession, source_root: str, cities_table: str, **params) -> DataFrame:
    """The daily run, with the cities read from a table."""
    return jobs.daily_refresh(spark, source_root, cities=read_current(spark, cities_table), **params)


JOBS = {
    "fetch_sources": fetch_sources,
    "ingest_to_lake": jobs.ingest_to_lake,
    "load_from_lake": jobs.load_from_lake,
    "direct_backfill": jobs.direct_backfill,
    "daily_refresh": daily_refresh,
    "load_cities": jobs.load_cities,
    "build_models": jobs.build_models,
    "city_flux_model": models.city_flux_model,
    "city_geos_model": models.city_geos_model,
    "city_monthly_agg": models.city_monthly_agg,
    "monthly_by_city_year": models.monthly_by_city_year,
    "radius_pairs": models.radius_pairs,
    "uncovered_cities": cities.uncovered_cities,
    "shared_cell_city_groups": cities.shared_cell_city_groups,
    "nearest_join": nearest.nearest_join,
    "closest_zone": nearest.closest_zone,
    "grid_monthly_agg": grid.grid_monthly_agg,
    "daily_coverage": quality.daily_coverage,
    "missing_days": quality.missing_days,
    "late_day_report": quality.late_day_report,
    "model_checks": quality.model_checks,
    "city_daily_summary": views.city_daily_summary,
    "describe_metrics": profile.describe_metrics,
    "column_profile": profile.column_profile,
    "point_json_scan": points.point_json_scan,
    "point_daily_means": points.point_daily_means,
    "city_temperature_forecast": forecast.city_temperature_forecast,
    "incremental_load": readings_stream.incremental_load,
    "streaming_city_daily": city_tables.streaming_city_daily,
    "streaming_monthly_update": city_tables.streaming_monthly_update,
    "point_response_stream": point_stream.point_response_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="heliogrid", description="Run a heliogrid job over a data folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data", help="the job's input: a folder of tables, or what a load job loads from")
    parser.add_argument("--out", help="save the returned rows here as Parquet")
    parser.add_argument("--params", default="{}", help="job parameters as JSON, e.g. '{\"radius\": 70000}'")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data, **json.loads(args.params))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
