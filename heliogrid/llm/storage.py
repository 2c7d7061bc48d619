"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from heliogrid.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Like a checkpoint it cuts the lineage and outlives lost executors, but takes a
    fraction of the disk. The folder's retention rules remove it.
    """
    return written(df, f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}")


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a function like ``stored`` for tables that are read within only, and remove those tables at the end.

    Shuffle files, too, go as soon as the query that wrote them ends; otherwise they stay until the driver happens
    to collect its garbage. So results that are used later must be stored or collected within.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/working-{uuid.uuid4().hex}"
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield lambda df: written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(setting, before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
