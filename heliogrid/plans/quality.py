"""Data-quality reports: repeated landings, coverage gaps, lag and model checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliogrid import schemas
from heliogrid.functions.calendar import SPAN_END, SPAN_START, day_of, day_range, to_day
from heliogrid.functions.keys import is_missing
from heliogrid.operators.sizing import bounded_broadcast
from heliogrid.plans import sqltext as _sql
from heliogrid.plans.models import DEFAULT_RADIUS_M, city_models
from heliogrid.session import prepare, workspace
from heliogrid.sources.store import replace_table
from heliogrid.sources.tables import read_grid

# Columns of the metrics whose missing values the daily coverage report counts.
COVERAGE_METRICS = schemas.TABLE_METRICS


def key_duplicates_frame(grid: DataFrame, kind: str) -> DataFrame:
    """Cell-days held by two or more rows: how many copies and how many distinct versions.

    Copies are counted on the key alone, so only three columns are shuffled
    for the whole table. Whole rows are then compared only for the keys held
    more than once (the key list is broadcast when it is within the bound);
    grouping treats NaN as equal to NaN and NULL as equal to NULL, and rows
    landed many times collapse map-side before they are shuffled.
    """
    key = ["lon", "lat", "time"]
    copies = grid.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    repeated = bounded_broadcast(copies)
    versions = (
        grid.join(repeated.select(*key), key)
        .groupBy(*grid.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return versions.join(repeated, key).select(F.lit(kind).alias("kind"), "lon", "lat", "time", "copies", "versions")


def readings_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid cell-days landed more than once, telling identical copies from revised ones."""
    out = None
    for kind in schemas.KINDS:
        part = key_duplicates_frame(read_grid(spark, base_dir, kind), kind)
        out = part if out is None else out.unionByName(part)
    return out


def dedupe_readings(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Drop exact repeated rows of the meteorology grid and write the result as a table.

    Revised copies that differ in any value are all kept.
    """
    g = read_grid(spark, base_dir, schemas.GEOS)
    return replace_table(g.distinct(), f"{workspace(spark, base_dir, root)}/geos_grid_deduped")


def _daily_stats(grid: DataFrame, kind: str) -> DataFrame:
    missing = None
    for m in COVERAGE_METRICS[kind]:
        term = F.when(is_missing(m), 1).otherwise(0)
        missing = term if missing is None else missing + term
    return grid.groupBy(day_of("time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lon", "lat").alias("cells"),
        F.sum(missing).cast("long").alias("missing_values"),
    )


def daily_coverage(spark: SparkSession, base_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per kind and every day of the range: rows landed, distinct cells and missing metric values."""
    prepare(spark)
    days = day_range(spark, start, end)
    out = None
    for kind in schemas.KINDS:
        stats = _daily_stats(read_grid(spark, base_dir, kind), kind)
        part = days.join(stats, "day", "left").select(
            F.lit(kind).alias("kind"),
            "day",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("cells", F.lit(0)).alias("cells"),
            F.coalesce("missing_values", F.lit(0)).cast("long").alias("missing_values"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def missing_days(spark: SparkSession, base_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Days of the range on which a grid kind has no rows: the list to fetch again."""
    prepare(spark)
    days = day_range(spark, start, end)
    out = None
    for kind in schemas.KINDS:
        present = read_grid(spark, base_dir, kind).select(day_of("time").alias("day")).distinct()
        part = days.join(present, "day", "left_anti").select(F.lit(kind).alias("kind"), "day")
        out = part if out is None else out.unionByName(part)
    return out


def kind_freshness(spark: SparkSession, base_dir: str, as_of=SPAN_END) -> DataFrame:
    """How many days each grid kind's latest day lags behind ``as_of``."""
    ref = to_day(as_of)
    out = None
    for kind in schemas.KINDS:
        part = read_grid(spark, base_dir, kind).agg(day_of(F.max("time")).alias("last_day")).select(
            F.lit(kind).alias("kind"),
            "last_day",
            F.datediff(F.lit(ref), F.col("last_day")).cast("int").alias("lag_days"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def late_days_frame(grid: DataFrame, kind: str) -> DataFrame:
    """Days whose first row landed after rows of a later day.

    Landing order is the order of files by modification time and path, then
    of rows within a file. For each day: where its first row landed, its
    rank in arrival order, and the latest calendar day already landed before
    it; a day is late when that day is after it.
    """
    landed = grid.select(
        day_of("time").alias("day"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # numeric aggregates per (file, day) first (a hash aggregation over every row),
    # then the earliest landing per day over that small table
    per_file = landed.groupBy("_path", "_mtime", "day").agg(
        F.min("_row").alias("_row"), F.count(F.lit(1)).alias("rows")
    )
    per_day = per_file.groupBy("day").agg(
        F.min(F.struct("_mtime", "_path", "_row")).alias("first_landed"),
        F.sum("rows").alias("rows"),
    )
    w = Window.orderBy("first_landed")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_day.select(
        "day", "rows", "first_landed",
        F.row_number().over(w).alias("arrival_rank"),
        F.max("day").over(before).alias("latest_day_before"),
    )
    return ranked.where(F.col("latest_day_before") > F.col("day")).select(
        F.lit(kind).alias("kind"),
        "day",
        "arrival_rank",
        F.col("first_landed._row").alias("first_row"),
        "rows",
        "latest_day_before",
        F.datediff("latest_day_before", "day").alias("days_late"),
    )


def late_day_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kind, days that landed after later days, and by how many days they trail."""
    out = None
    for kind in schemas.KINDS:
        part = late_days_frame(read_grid(spark, base_dir, kind), kind)
        out = part if out is None else out.unionByName(part)
    return out


def check_results(model: DataFrame, model_name: str, column: str = "GEO_ID") -> tuple[DataFrame, DataFrame]:
    """The ``unique`` and ``not_null`` checks of one column, as warnings.

    Returns (summary rows, failing values with their counts).
    """
    counts = model.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    failing = counts.where(F.col("count") > 1).select(
        F.lit(model_name).alias("model"), F.col(column).alias("value"), "count"
    )
    unique = failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model_name).alias("model"), F.lit("unique").alias("check"), F.lit(column).alias("column"),
        "failures", F.lit("warn").alias("severity"),
    )
    not_null = model.where(F.col(column).isNull()).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model_name).alias("model"), F.lit("not_null").alias("check"), F.lit(column).alias("column"),
        "failures", F.lit("warn").alias("severity"),
    )
    return unique.unionByName(not_null), failing


def run_model_checks(models: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Run the checks on each model; write the failing values as a side table; never raise."""
    summary, failing = None, None
    for name, frame in models.items():
        s, f = check_results(frame, name)
        summary = s if summary is None else summary.unionByName(s)
        failing = f if failing is None else failing.unionByName(f)
    replace_table(failing, f"{out_dir}/model_check_failures")
    return replace_table(summary, f"{out_dir}/model_checks")


def model_checks(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M,
                 root: str | None = None) -> DataFrame:
    """GEO_ID ``unique`` and ``not_null`` checks on both city models, reported as warnings."""
    _, geos, flux = city_models(spark, base_dir, radius, None)
    return run_model_checks(
        {"city_flux_model": flux, "city_geos_model": geos}, workspace(spark, base_dir, root)
    )


def unmatched_city_days(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per city: days with rows in both models, and days with rows in only one of them."""
    _, geos, flux = city_models(spark, base_dir, radius, None)
    g = geos.select("city_id", "time").distinct().withColumn("_g", F.lit(1))
    f = flux.select("city_id", "time").distinct().withColumn("_f", F.lit(1))
    both = g.join(f, ["city_id", "time"], "full_outer")
    return both.groupBy("city_id").agg(
        F.count(F.when(F.col("_g").isNotNull() & F.col("_f").isNotNull(), 1)).alias("both_days"),
        F.count(F.when(F.col("_g").isNotNull() & F.col("_f").isNull(), 1)).alias("geos_only_days"),
        F.count(F.when(F.col("_g").isNull() & F.col("_f").isNotNull(), 1)).alias("flux_only_days"),
    )


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).

def _dup_sql(kind: str, table: str) -> str:
    return f"""
SELECT '{kind}' AS kind, lon, lat, time::timestamp AS time, sum(n) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) v
GROUP BY lon, lat, time HAVING sum(n) >= 2
"""


READINGS_KEY_DUPLICATES_SQL = _dup_sql("geos", "geos_grid") + "UNION ALL" + _dup_sql("flux", "flux_grid")

DEDUPE_READINGS_SQL = (
    "SELECT DISTINCT " + ", ".join(["time::timestamp AS time", "lat", "lon"] + schemas.GEOS_VARIABLES)
    + " FROM geos_grid"
)


def _coverage_sql(kind: str, table: str) -> str:
    missing = " + ".join(f"(CASE WHEN {m} IS NULL OR isnan({m}) THEN 1 ELSE 0 END)" for m in COVERAGE_METRICS[kind])
    return f"""
SELECT '{kind}' AS kind, d.day, coalesce(s.rows, 0) AS rows, coalesce(s.cells, 0) AS cells,
       coalesce(s.missing_values, 0)::BIGINT AS missing_values
FROM (SELECT generate_series::date AS day FROM generate_series(DATE '2022-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) d
LEFT JOIN (
  SELECT time::date AS day, count(*) AS rows, count(DISTINCT (lon, lat)) AS cells, sum({missing}) AS missing_values
  FROM {table} GROUP BY 1
) s ON s.day = d.day
"""


DAILY_COVERAGE_SQL = _coverage_sql("geos", "geos_grid") + "UNION ALL" + _coverage_sql("flux", "flux_grid")


def _missing_days_sql(kind: str, table: str) -> str:
    return f"""
SELECT '{kind}' AS kind, d.day
FROM (SELECT generate_series::date AS day FROM generate_series(DATE '2022-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) d
WHERE d.day NOT IN (SELECT DISTINCT time::date FROM {table})
"""


MISSING_DAYS_SQL = _missing_days_sql("geos", "geos_grid") + "UNION ALL" + _missing_days_sql("flux", "flux_grid")

KIND_FRESHNESS_SQL = """
SELECT 'geos' AS kind, max(time)::date AS last_day, (DATE '2023-03-31' - max(time)::date)::INTEGER AS lag_days FROM geos_grid
UNION ALL
SELECT 'flux', max(time)::date, (DATE '2023-03-31' - max(time)::date)::INTEGER FROM flux_grid
"""

UNMATCHED_CITY_DAYS_SQL = f"""
WITH g AS (SELECT DISTINCT city_id, time FROM ({_sql.geos_model_sql()}) m),
     f AS (SELECT DISTINCT city_id, time FROM ({_sql.flux_model_sql()}) m),
     b AS (
       SELECT coalesce(g.city_id, f.city_id) AS city_id, g.city_id IS NOT NULL AS in_g, f.city_id IS NOT NULL AS in_f
       FROM g FULL OUTER JOIN f ON g.city_id = f.city_id AND g.time = f.time
     )
SELECT city_id,
       count(*) FILTER (WHERE in_g AND in_f) AS both_days,
       count(*) FILTER (WHERE in_g AND NOT in_f) AS geos_only_days,
       count(*) FILTER (WHERE in_f AND NOT in_g) AS flux_only_days
FROM b GROUP BY city_id
"""


def _check_sql(model: str, statement: str) -> str:
    return f"""
SELECT '{model}' AS model, 'unique' AS "check", 'GEO_ID' AS "column",
       (SELECT count(*) FROM (SELECT GEO_ID FROM ({statement}) m WHERE GEO_ID IS NOT NULL
                              GROUP BY GEO_ID HAVING count(*) > 1)) AS failures, 'warn' AS severity
UNION ALL
SELECT '{model}', 'not_null', 'GEO_ID', (SELECT count(*) FROM ({statement}) m WHERE GEO_ID IS NULL), 'warn'
"""


MODEL_CHECKS_SQL = (
    _check_sql("city_flux_model", _sql.flux_model_sql()) + "UNION ALL" + _check_sql("city_geos_model", _sql.geos_model_sql())
)
