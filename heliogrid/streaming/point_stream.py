"""Point-series replies parsed as they arrive, into a values table and a quarantine.

Two file-sink streams share one parser: one writes the hourly values, the
other the bad replies with their reasons. Each sink's commit log and
checkpoint make every reply land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliogrid.session import prepare, workspace
from heliogrid.sources.point_json import VALUES_COLUMNS, parse_replies
from heliogrid.sources.store import read_table_or_empty
from heliogrid.streaming.common import file_stream

REPLIES_SCHEMA_DDL = (
    "request_id bigint, requested_at timestamp, latitude double, longitude double, community string, "
    "parameters string, start_date string, end_date string, time_standard string, status int, body string"
)


def point_response_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Parse replies landing in ``base_dir`` into the values table; bad replies go to the quarantine."""
    prepare(spark)
    out = f"{workspace(spark, base_dir, root)}/streams"
    schema = spark.createDataFrame([], REPLIES_SCHEMA_DDL).schema
    replies = file_stream(spark, base_dir, "point_responses*.parquet", schema)
    values, quarantine = parse_replies(replies)
    sinks = [
        (values.select(*VALUES_COLUMNS), "point_values"),
        (quarantine, "point_quarantine"),
    ]
    queries = [
        frame.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{out}/{name}")
        for frame, name in sinks
    ]
    for q in queries:
        q.awaitTermination()
    values_schema = spark.createDataFrame(
        [], "request_id bigint, lat double, lon double, parameter string, time timestamp, value double"
    ).schema
    return read_table_or_empty(spark, f"{out}/point_values", values_schema)
