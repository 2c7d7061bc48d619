"""Load jobs: source days to the lake, lake to readings tables, backfills and the daily run.

Every job is safe to rerun. Landing replaces whole lake days; the backfill
records finished days and reloads any day it had not finished; the daily run
replaces its day in the readings tables before rebuilding the city models.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid import schemas
from heliogrid.functions.calendar import SPAN_END, SPAN_START, day_range, to_day
from heliogrid.operators.sizing import cut_lineage
from heliogrid.plans.models import DEFAULT_RADIUS_M, both_models, city_frame, monthly_from_models
from heliogrid.plans.quality import run_model_checks
from heliogrid.session import prepare, workspace
from heliogrid.sources import lake
from heliogrid.sources.cities_csv import read_cities_csv
from heliogrid.sources.daily_files import list_source_files, read_parquet_days
from heliogrid.sources.readings import (
    append_readings, create_readings_table, read_readings, readings_rows, replace_days,
)
from heliogrid.sources.store import read_table_or_empty, replace_table
from heliogrid.sources.tables import read_cities, read_grid

log = logging.getLogger(__name__)


def _decode(spark: SparkSession, paths: list[str], source_format: str) -> DataFrame:
    """Decode source days with every variable that their files hold."""
    if source_format == "parquet":
        return read_parquet_days(spark, paths)
    if source_format == "netcdf":
        from heliogrid.sources.netcdf import read_netcdf_files

        return read_netcdf_files(spark, paths)
    raise ValueError(f"unknown source format {source_format!r}")


_EXTENSIONS = {"parquet": "parquet", "netcdf": "nc"}


def source_manifest(spark: SparkSession, source_root: str, start, end, source_format: str = "parquet") -> DataFrame:
    """(day, kind, paths) for every day of the range and both kinds; paths is NULL where no file exists."""
    slots = day_range(spark, start, end).select("day", F.explode(F.array(*[F.lit(k) for k in schemas.KINDS])).alias("kind"))
    files = None
    for kind in schemas.KINDS:
        f = list_source_files(spark, source_root, kind, _EXTENSIONS[source_format])
        files = f if files is None else files.unionByName(f)
    files = files.groupBy("kind", "day").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    return slots.join(files, ["kind", "day"], "left").select("day", "kind", "paths")


def _paths_by_kind(manifest: DataFrame) -> dict[str, list[str]]:
    """Existing source paths per kind; the list is bounded by the files of the range."""
    out: dict[str, list[str]] = {k: [] for k in schemas.KINDS}
    for r in manifest.where(F.col("paths").isNotNull()).select("kind", "paths").collect():
        out[r["kind"]] += r["paths"]
    return out


def ingest_to_lake(spark: SparkSession, source_root: str, lake_root: str, start=SPAN_START, end=SPAN_END,
                   source_format: str = "parquet") -> DataFrame:
    """Land every available source day of the range, both kinds, into the lake.

    Returns one row per (day, kind) of the range: ``landed`` with the rows
    written to the lake for that day, or ``missing`` with 0 when the source
    has no file for it yet. Missing days never stop the others. Rows are counted
    in the lake after the write, so each source file is decoded once.
    """
    prepare(spark)
    manifest = source_manifest(spark, source_root, start, end, source_format)
    paths = _paths_by_kind(manifest)
    counts = spark.createDataFrame([], "day date, kind string, rows bigint")
    for kind, kind_paths in paths.items():
        if not kind_paths:
            log.warning("no %s source days in %s..%s", kind, start, end)
            continue
        lake.land(_decode(spark, kind_paths, source_format), lake_root, kind)
        landed = lake.lake_day_counts(spark, lake_root, kind, start, end)
        counts = counts.unionByName(cut_lineage(landed.select("day", F.lit(kind).alias("kind"), "rows")))
    return manifest.join(counts, ["day", "kind"], "left").select(
        "day", "kind",
        F.when(F.col("paths").isNotNull(), F.lit("landed")).otherwise(F.lit("missing")).alias("status"),
        F.when(F.col("paths").isNotNull(), F.coalesce("rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
    )


def load_from_lake(spark: SparkSession, lake_root: str, table_path: str, kind: str, start=SPAN_START,
                   end=SPAN_END, report_path: str | None = None) -> DataFrame:
    """Append lake days of a kind to its readings table.

    Only the lake folders of the range are read, with the chosen metrics
    declared (extra variables are ignored). Days of the range absent from the
    lake add nothing; they are logged and, with ``report_path``, written
    there. Loading a day again appends it again. Returns the appended rows.
    """
    prepare(spark)
    create_readings_table(spark, table_path, kind)
    rows = readings_rows(
        lake.read_lake(spark, lake_root, kind, start, end, schemas.TABLE_METRICS[kind]), kind
    )
    append_readings(rows, table_path)
    present = lake.lake_day_counts(spark, lake_root, kind, start, end).select("day")
    absent = day_range(spark, start, end).join(present, "day", "left_anti").select(F.lit(kind).alias("kind"), "day")
    if report_path:
        replace_table(absent, report_path)
    n_absent = absent.count()
    if n_absent:
        log.warning("%d %s days of %s..%s are not in the lake", n_absent, kind, start, end)
    return rows


PROGRESS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("lake_rows", T.LongType()),
    T.StructField("table_rows", T.LongType()),
])


def direct_backfill(spark: SparkSession, source_root: str, lake_root: str, tables_root: str,
                    start=SPAN_START, end=SPAN_END, source_format: str = "parquet",
                    months_per_chunk: int = 6) -> DataFrame:
    """Backfill a range in one pass: decode each source day once, land it and load it.

    Days are processed in chunks of ``months_per_chunk`` calendar months. A
    chunk is written to the lake and loaded from there, which replaces exactly
    those days, so a chunk interrupted half-way is redone without duplicates.
    Finished days are recorded under ``{tables_root}/backfill_progress`` and
    skipped by a restart. Returns one row per (day, kind) of the range.
    """
    prepare(spark)
    progress_path = f"{tables_root}/backfill_progress"
    manifest = source_manifest(spark, source_root, start, end, source_format)
    done = read_table_or_empty(spark, progress_path, PROGRESS_SCHEMA).where(F.col("status") == "loaded")
    done_keys = {(r["day"], r["kind"]) for r in done.select("day", "kind").distinct().collect()}
    pending: dict[tuple[str, int], list[tuple[dt.date, list[str]]]] = {}
    for r in manifest.where(F.col("paths").isNotNull()).collect():
        if (r["day"], r["kind"]) in done_keys:
            continue
        chunk = (r["day"].year * 12 + r["day"].month - 1) // max(int(months_per_chunk), 1)
        pending.setdefault((r["kind"], chunk), []).append((r["day"], r["paths"]))
    for (kind, _chunk), entries in sorted(pending.items()):
        days = [d for d, _ in entries]
        lake.land(_decode(spark, [p for _, paths in entries for p in paths], source_format), lake_root, kind)
        landed = lake.read_lake(spark, lake_root, kind, min(days), max(days), schemas.TABLE_METRICS[kind]).where(
            F.make_date("year", "month", "day").isin(days)
        )
        table = f"{tables_root}/{kind}_readings"
        loaded = replace_days(spark, landed, table, kind, days)
        lake_counts = landed.groupBy(F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("lake_rows"))
        table_counts = loaded.groupBy(F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("table_rows"))
        finished = (
            spark.createDataFrame([(d,) for d in days], "day date")
            .join(lake_counts, "day", "left")
            .join(table_counts, "day", "left")
            .select(
                "day", F.lit(kind).alias("kind"), F.lit("loaded").alias("status"),
                F.coalesce("lake_rows", F.lit(0)).cast("long").alias("lake_rows"),
                F.coalesce("table_rows", F.lit(0)).cast("long").alias("table_rows"),
            )
        )
        finished.write.mode("append").parquet(progress_path)
    recorded = read_table_or_empty(spark, progress_path, PROGRESS_SCHEMA).where(F.col("status") == "loaded")
    recorded = recorded.groupBy("day", "kind").agg(
        F.max("lake_rows").alias("lake_rows"), F.max("table_rows").alias("table_rows")
    )
    return manifest.join(recorded, ["day", "kind"], "left").select(
        "day", "kind",
        F.when(F.col("paths").isNotNull(), F.lit("loaded")).otherwise(F.lit("missing")).alias("status"),
        F.when(F.col("paths").isNotNull(), F.coalesce("lake_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("lake_rows"),
        F.when(F.col("paths").isNotNull(), F.coalesce("table_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("table_rows"),
    )


def build_models_from_tables(spark: SparkSession, cities, geos_readings: DataFrame, flux_readings: DataFrame,
                             out_dir: str, radius: float = DEFAULT_RADIUS_M, limit: int | None = None) -> DataFrame:
    """Rebuild both city models and the monthly model as tables, checking the models as warnings.

    Each table is fully replaced, so a rerun gives the same tables. The
    monthly model is computed from the written city-model tables.
    """
    cities_f = city_frame(cities, limit)
    geos_frame, flux_frame = both_models(cities_f, geos_readings, flux_readings, radius)
    flux_model = replace_table(flux_frame, f"{out_dir}/city_flux_model")
    geos_model = replace_table(geos_frame, f"{out_dir}/city_geos_model")
    run_model_checks({"city_flux_model": flux_model, "city_geos_model": geos_model}, out_dir)
    monthly = monthly_from_models(geos_model, flux_model, cities_f)
    return replace_table(monthly, f"{out_dir}/city_monthly_agg")


def build_models(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M, limit: int | None = None,
                 root: str | None = None) -> DataFrame:
    """Model build entry point: checks, both city models and the monthly model, as tables.

    ``radius`` is in metres (the production run uses 70,000) and ``limit``
    keeps only the cities with the smallest ids (off by default). Returns
    the monthly model table.
    """
    prepare(spark)
    return build_models_from_tables(
        spark, read_cities(spark, base_dir), read_grid(spark, base_dir, schemas.GEOS),
        read_grid(spark, base_dir, schemas.FLUX), workspace(spark, base_dir, root), radius, limit,
    )


def daily_refresh(spark: SparkSession, source_root: str, lake_root: str, tables_root: str, cities: DataFrame,
                  run_date=None, radius: float = DEFAULT_RADIUS_M, source_format: str = "parquet") -> DataFrame:
    """The scheduled daily run: land and load one day for both kinds, then rebuild the models.

    A kind whose file is not there yet (irradiance lags several days) is
    reported ``missing`` and does not stop the run. The day replaces any
    earlier load of itself, so rerunning a day never duplicates it.
    """
    prepare(spark)
    day = to_day(run_date)
    status = ingest_to_lake(spark, source_root, lake_root, day, day, source_format)
    landed = {r["kind"] for r in status.where(F.col("status") == "landed").select("kind").collect()}
    for kind in schemas.KINDS:
        table = f"{tables_root}/{kind}_readings"
        create_readings_table(spark, table, kind)
        if kind in landed:
            batch = lake.read_lake(spark, lake_root, kind, day, day, schemas.TABLE_METRICS[kind])
            replace_days(spark, batch, table, kind, [day])
    geos = read_readings(spark, f"{tables_root}/geos_readings", schemas.GEOS)
    flux = read_readings(spark, f"{tables_root}/flux_readings", schemas.FLUX)
    build_models_from_tables(spark, cities, geos, flux, tables_root, radius)
    counts = None
    for kind in schemas.KINDS:
        c = read_readings(spark, f"{tables_root}/{kind}_readings", kind, [day]).agg(F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), "n")
        counts = c if counts is None else counts.unionByName(c)
    return status.join(counts, "kind").select(
        "kind", "day", F.when(F.col("status") == "landed", F.lit("loaded")).otherwise(F.lit("missing")).alias("status"),
        F.when(F.col("status") == "landed", F.col("n")).otherwise(F.lit(0)).cast("long").alias("rows"),
    )


def load_cities(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read the cities file into the cities table with its ordinal and WKT point."""
    prepare(spark)
    return replace_table(read_cities_csv(spark, csv_path), table_path)


def reload_days(spark: SparkSession, batch: DataFrame, table_path: str, kind: str, days) -> DataFrame:
    """Reload chosen days into a readings table from ``batch`` and return the whole table after it."""
    prepare(spark)
    replace_days(spark, batch, table_path, kind, days)
    return read_readings(spark, table_path, kind)
