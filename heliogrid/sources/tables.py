"""Access to the input tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliogrid import schemas
from heliogrid.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_grid(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """The flattened daily grid of a kind (``geos_grid`` or ``flux_grid``)."""
    return read_table(spark, base_dir, schemas.GRID_TABLES[schemas.check_kind(kind)])


def read_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "world_cities")
