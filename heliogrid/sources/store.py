"""Path-based Parquet tables that jobs fully replace or append to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it.

    A version becomes the table's current one in one step, by an empty file of its name that is made when all its rows are
    written. So a stop leaves the earlier version current, and results that still read an earlier version stay readable.
    Earlier versions stay on disk until the table's retention rules remove them. Read the table with :func:`read_current`.
    """
    spark = df.sparkSession
    latest = _current_version(spark, path)
    name = f"{int(latest.split('-')[0]) + 1 if latest else 1:08d}-{uuid.uuid4().hex[:12]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_version_path(path, name))
    folder, fs = _file_system(spark, f"{path.rstrip('/')}/current/{name}")
    fs.create(folder, False).close()
    return spark.read.parquet(_version_path(path, name))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table that :func:`replace_table` writes, or a plain Parquet table."""
    latest = _current_version(spark, path)
    return spark.read.parquet(_version_path(path, latest) if latest else path)


def _version_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/versions/{name}"


def _current_version(spark: SparkSession, path: str) -> str | None:
    folder, fs = _file_system(spark, f"{path.rstrip('/')}/current")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return max(names, default=None)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by a job, or an empty frame of ``schema`` if it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _file_system(spark: SparkSession, path: str):
    """The path as an object of Hadoop's file systems, and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, root: str, suffix: str) -> list[str]:
    """Paths of the visible files under ``root`` (recursively) ending in ``suffix``.

    Spark's file index does the listing (in parallel tasks when there are
    many folders) and returns the names in one call; names starting with
    ``_`` or ``.`` (commit markers, checksums) are skipped. Contents are not read.
    """
    if not table_exists(spark, root):
        return []
    index = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(root)
    )
    return list(index.inputFiles())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created earlier in the same run."""
    hpath, fs = _file_system(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def upsert_partitions(updates: DataFrame, table_path: str, keys: list[str], partition_col: str,
                      staging_root: str) -> None:
    """Insert or replace rows by key, rewriting only the partitions the updates touch.

    The touched partitions are merged (old rows whose key is not updated,
    plus the updates), staged, and then written over the table with dynamic
    partition overwrite. Running the same updates twice gives the same table.
    """
    spark = updates.sparkSession
    parts = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not parts:
        return
    schema = updates.schema
    if table_exists(spark, table_path):
        existing = spark.read.schema(schema).parquet(table_path).where(F.col(partition_col).isin(parts))
        merged = existing.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    else:
        merged = updates
    staged = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(staged)
    (
        spark.read.schema(schema).parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )
    remove_own_path(spark, staged)
