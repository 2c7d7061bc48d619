"""Profiles of the tables: summary statistics, column presence, warehouse types and sketches.

Every statistic over many columns is computed in one pass over the table:
metric values are unpivoted in the scan and aggregated per metric, with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid import schemas
from heliogrid.functions.keys import nan_to_null
from heliogrid.operators.quantiles import exact_quantiles
from heliogrid.session import prepare, workspace
from heliogrid.sources.store import replace_table
from heliogrid.sources.tables import read_grid, read_table

# Tables described by the column profile and the type map.
PROFILED_TABLES = ["geos_grid", "flux_grid", "world_cities", "point_responses", "zone_points", "probe_points"]

# Rank error of the approximate quantiles, as a fraction of the row count.
QUANTILE_ACCURACY = 10_000


def metric_values(frame: DataFrame, metrics: list[str]) -> DataFrame:
    """(metric, v) rows: every metric value of every row, NaN turned into NULL.

    Grouping these by metric keeps partial aggregation before the shuffle
    and spreads the final merge over one task per metric, instead of merging
    every metric's buffers in a single task.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), nan_to_null(m).alias("v")) for m in metrics])
    return frame.select(F.explode(pairs).alias("r")).select("r.metric", "r.v")


def describe_frame(frame: DataFrame, metrics: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each metric, NaN skipped.

    The quartiles are exact and computed by distributed order statistics, so
    no task ever holds all of a metric's distinct values.
    """
    long = metric_values(frame, metrics)
    stats = long.groupBy("metric").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_quantiles(long, "metric", "v", [0.25, 0.5, 0.75]).groupBy("metric").agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("quantile"))).alias(name)
          for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    names = frame.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    return names.join(stats, "metric", "left").join(quartiles, "metric", "left").select(
        "metric", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def describe_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of every geos metric; quartiles interpolate between neighbours."""
    return describe_frame(read_grid(spark, base_dir, schemas.GEOS), schemas.GEOS_VARIABLES)


def approx_quantiles_frame(frame: DataFrame, metrics: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles and median (rank error about 1/accuracy) per metric."""
    stats = metric_values(frame, metrics).groupBy("metric").agg(
        F.count("v").alias("count"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return stats.select("metric", "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_metric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and median of every geos metric within a 1% rank error."""
    return approx_quantiles_frame(read_grid(spark, base_dir, schemas.GEOS), schemas.GEOS_VARIABLES)


def approx_distinct_grid_points(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct grid points and distinct days per kind."""
    out = None
    for kind in schemas.KINDS:
        part = read_grid(spark, base_dir, kind).agg(
            F.lit(kind).alias("kind"),
            F.approx_count_distinct(F.struct("lon", "lat"), rsd).cast("double").alias("points"),
            F.approx_count_distinct("time", rsd).cast("double").alias("days"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _present(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count(nan_to_null(c))
    return F.count(c)


def column_profile_frame(frame: DataFrame, table_name: str) -> DataFrame:
    """Per column: its type name, how many values are present (not NULL, not NaN), and the row count."""
    fields = frame.schema.fields
    one = frame.agg(F.count(F.lit(1)).alias("_rows"), *[_present(f).alias(f"_p{i}") for i, f in enumerate(fields)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_p{i}").alias("present"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("r")
    return one.select(F.lit(table_name).alias("table_name"), rows, "_rows").select(
        "table_name", "r.column_name", "r.data_type", "r.present", F.col("_rows").alias("rows")
    )


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each column of each table: type, present values and the table's row count."""
    out = None
    for name in PROFILED_TABLES:
        part = column_profile_frame(read_table(spark, base_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_type(name: str, data_type: T.DataType) -> str:
    """Warehouse type of a column: GEOGRAPHY for COORDS, else by Spark type, STRING as fallback."""
    if name == "COORDS":
        return "GEOGRAPHY"
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "INTEGER"
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return "FLOAT"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    return "STRING"


_CAST_TARGET = {"BOOLEAN": "boolean", "INTEGER": "bigint", "FLOAT": "double", "TIMESTAMP": "timestamp",
                "STRING": "string"}


def conform(frame: DataFrame) -> DataFrame:
    """Cast every column to its warehouse type; unmapped types become text.

    A GEOGRAPHY column keeps its value (a point struct or its text form).
    """
    cols = []
    for f in frame.schema.fields:
        kind = warehouse_type(f.name, f.dataType)
        c = F.col(f"`{f.name}`")
        cols.append((c if kind == "GEOGRAPHY" else c.cast(_CAST_TARGET[kind])).alias(f.name))
    return frame.select(*cols)


def type_map_frame(frame: DataFrame, table_name: str) -> DataFrame:
    """One row per column: name, 1-based position and warehouse type."""
    spark = frame.sparkSession
    rows = [(table_name, f.name, i + 1, warehouse_type(f.name, f.dataType)) for i, f in enumerate(frame.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, warehouse_type string")


def conform_types(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Map every column of the tables onto the warehouse type set and write the conformed tables.

    Each table is written with every column cast to its mapped type (text for
    anything unmapped) under ``{root}/conformed/``; the returned rows list
    each column's position and warehouse type.
    """
    prepare(spark)
    out_dir = f"{workspace(spark, base_dir, root)}/conformed"
    out = None
    for name in PROFILED_TABLES:
        table = read_table(spark, base_dir, name)
        replace_table(conform(table), f"{out_dir}/{name}")
        part = type_map_frame(table, name)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).

def _describe_sql(metric: str) -> str:
    v = f"(CASE WHEN isnan({metric}) THEN NULL ELSE {metric} END)"
    return (
        f"SELECT '{metric}' AS metric, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM geos_grid"
    )


DESCRIBE_METRICS_SQL = "\nUNION ALL\n".join(_describe_sql(m) for m in schemas.GEOS_VARIABLES)
