"""Replies of the hourly point-series service: parsing and quarantine.

Each reply body is parsed once, into a Variant, which also tells valid JSON
from cut-off or non-JSON text. The parameter series are then read from it
with a declared type, ``map<name, map<yyyyMMddHH, value>>``, and exploded to
one row per request, parameter and hour, entirely in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Value the service writes for a missing hour when the reply's header names none.
DEFAULT_FILL_VALUE = -999.0
SERIES_TYPE = "map<string,map<string,double>>"

VALUES_COLUMNS = ["request_id", "lat", "lon", "parameter", "time", "value"]


def _parsed(replies: DataFrame) -> DataFrame:
    # as the only element of a list, so that text after the reply's object makes it invalid
    doc = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    doc = F.when(F.size(F.try_variant_get(doc, "$", "array<variant>")) == 1, F.try_variant_get(doc, "$[0]", "variant"))
    return replies.select(
        "*",
        doc.alias("_doc"),
    ).select(
        "*",
        F.try_variant_get(F.col("_doc"), "$.properties.parameter", SERIES_TYPE).alias("_series"),
        F.coalesce(
            F.try_variant_get(F.col("_doc"), "$.header.fill_value", "double"), F.lit(DEFAULT_FILL_VALUE)
        ).alias("_fill"),
    )


def _unreadable_hours() -> Column:
    """Whether any hour key of the reply cannot be read; such hours give no values."""
    hours = F.flatten(F.transform(F.map_values("_series"), F.map_keys))
    return F.exists(hours, lambda k: F.try_to_timestamp(k, F.lit("yyyyMMddHH")).isNull())


def _reason() -> Column:
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty body"))
        .when(F.col("_doc").isNull(), F.lit("invalid json"))
        .when(F.col("_series").isNull(), F.lit("no parameter object"))
    )


def parse_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split replies into (values, quarantine).

    values: one row per request, parameter and hour of every good reply;
    ``time`` is the hour key read as given (never shifted for the time
    standard) and ``value`` is NULL where it equals the reply's fill value.
    quarantine: one row per bad reply with its request id and a reason, and one
    for each good reply that holds unreadable hours besides its values.
    """
    return parse_replies_keeping(replies, [])


def parse_replies_keeping(replies: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """:func:`parse_replies`, carrying the request columns ``keep`` into the values."""
    p = _parsed(replies).select("*", _reason().alias("_reason"))
    good = p.where(F.col("_reason").isNull())
    values = (
        good.select(
            "request_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *keep, "_fill",
            F.explode("_series").alias("parameter", "_hours"),
        )
        .select("*", F.explode("_hours").alias("_key", "_value"))
        .select(
            "request_id", "lat", "lon", *keep, "parameter",
            F.try_to_timestamp(F.col("_key"), F.lit("yyyyMMddHH")).alias("time"),
            F.when(F.col("_value") == F.col("_fill"), F.lit(None).cast("double")).otherwise(F.col("_value")).alias("value"),
        )
        .where(F.col("time").isNotNull())
    )
    quarantine = p.select(
        "request_id", "status",
        F.coalesce("_reason", F.when(_unreadable_hours(), F.lit("unreadable hour"))).alias("reason"),
    ).where(F.col("reason").isNotNull())
    return values, quarantine
