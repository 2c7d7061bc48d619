"""Daily source files of the grids: discovery and decoding.

A source holds one file (or one folder of part files) per kind and day,
somewhere under ``{source_root}/{kind}/``, with the day written in its path
as ``yyyyMMdd`` right after ``_`` or ``=``. Only the (kind, day, path)
manifest, bounded by the number of days, is handled on the driver; decoding
and writing run in executor tasks.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from heliogrid import schemas
from heliogrid.sources.store import list_files

# The day in a source path: eight digits after '_' or '=', before '_', '.', '/' or the end.
DAY_IN_PATH = r"^.*[_=]([0-9]{8})(?=[_./]|$)"
_DAY_RE = re.compile(DAY_IN_PATH)


def list_source_files(spark: SparkSession, source_root: str, kind: str, extension: str) -> DataFrame:
    """(kind, day, path) of every source file of a kind; file contents are not read."""
    schemas.check_kind(kind)
    found = []
    for path in list_files(spark, f"{source_root.rstrip('/')}/{kind}", f".{extension}"):
        m = _DAY_RE.match(path)
        if m:
            found.append((kind, dt.datetime.strptime(m.group(1), "%Y%m%d").date(), path))
    return spark.createDataFrame(found, "kind string, day date, path string")


def read_parquet_days(spark: SparkSession, paths: list[str], schema=None) -> DataFrame:
    """Flattened rows of Parquet day files.

    With a declared ``schema`` no file footer is read up front; without one
    the files' schemas are merged so that every variable is kept.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("mergeSchema", "true")
    return reader.parquet(*paths)
