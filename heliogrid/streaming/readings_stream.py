"""Incremental load of landed grid rows into the readings tables.

The stream reads landed Parquet files as they appear. Each micro-batch is a load
of its own in the readings table, named after the checkpoint and the batch. A
restart resumes from the checkpoint, and an interrupted batch that runs again replaces
its own rows, so nothing is added twice. Days that land late are simply rows
of a later batch, and batch jobs may append to or reload the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliogrid import schemas
from heliogrid.sources import lake
from heliogrid.session import prepare, workspace
from heliogrid.sources.readings import append_readings, create_readings_table, read_readings, readings_rows
from heliogrid.streaming.common import file_stream


def lake_stream(spark: SparkSession, lake_root: str, kind: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of one kind as they land in the lake (``kind=/year=/month=/day=`` folders), as a stream.

    The stream watches the whole lake (file streams discover partition
    folders from the root) and keeps the rows of ``kind``. Every variable of
    the kind is declared, so days landed later are picked up without schema
    inference.
    """
    schema = lake.lake_schema(kind, schemas.GRID_VARIABLES[schemas.check_kind(kind)])
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(lake_root).where(F.col("kind") == F.lit(kind))


def start_readings_load(landed: DataFrame, kind: str, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start streaming landed rows of a kind into its readings table."""
    create_readings_table(landed.sparkSession, table_path, kind)
    name = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]

    def load(batch: DataFrame, batch_id: int) -> None:
        append_readings(batch, table_path, f"stream-{name}-{batch_id}")

    writer = readings_rows(landed, kind).writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_load(spark: SparkSession, base_dir: str, root: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed grid rows of both kinds into their readings tables; return the geos table.

    The grid tables in ``base_dir`` are the landed files. Progress lives in
    each stream's checkpoint, so running this again adds nothing twice.
    """
    prepare(spark)
    out = f"{workspace(spark, base_dir, root)}/streams"
    queries = []
    for kind in schemas.KINDS:
        landed = file_stream(spark, base_dir, f"{schemas.GRID_TABLES[kind]}*.parquet", schemas.grid_schema(kind),
                             files_per_trigger)
        queries.append(start_readings_load(landed, kind, f"{out}/{kind}_readings", f"{out}/_checkpoints/{kind}_readings"))
    for q in queries:
        q.awaitTermination()
    return read_readings(spark, f"{out}/{schemas.GEOS}_readings", schemas.GEOS)
