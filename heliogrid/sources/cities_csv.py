"""The world cities file: comma-separated text with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.geo import point_wkt
from heliogrid.operators.ordinal import with_input_ordinal
from heliogrid.schemas import CITIES_SCHEMA

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "false", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the cities file, taking columns by header name and giving each its declared type.

    Quoted fields keep commas and doubled quotes; an empty field is NULL; the
    text ``NA`` stays text. ``GEO_ID`` is the row's zero-based position in the
    file and ``COORDS`` its well-known-text point.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    missing = [f.name for f in CITIES_SCHEMA.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"cities file lacks columns {missing}")
    typed = raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in CITIES_SCHEMA.fields])
    ordered = with_input_ordinal(typed, "GEO_ID")
    return ordered.select(*[f.name for f in CITIES_SCHEMA.fields], "GEO_ID", point_wkt("lng", "lat").alias("COORDS"))
