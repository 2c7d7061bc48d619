"""Stream sources, checkpoints and the radius join against a fixed city list."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.functions.geo import haversine_m, unit_vector
from heliogrid.operators.radius import bucket_side
from heliogrid.operators.sizing import bounded_broadcast


STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so state larger than memory spills to local disk."""
    spark.conf.set(
        STATE_STORE_PROVIDER_KEY,
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def file_stream(spark: SparkSession, directory: str, file_glob: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``directory`` whose names match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(directory)


def stream_cities_within(rows: DataFrame, cities_f: DataFrame, radius_m: float) -> DataFrame:
    """Streaming rows joined to every fixed city within the radius (stream-static join).

    Cities are expanded to their 27 neighbouring 3-D buckets and broadcast
    after a size check; each streaming row computes its bucket and joins on it.
    """
    side = bucket_side(radius_m)
    cx, cy, cz = unit_vector("center_lon", "center_lat")
    offsets = F.array(*[F.array(*[F.lit(d) for d in o]) for o in itertools.product((-1, 0, 1), repeat=3)])
    centers = cities_f.select(
        "city_id", "center_lon", "center_lat",
        F.floor(cx / side).alias("_x"), F.floor(cy / side).alias("_y"), F.floor(cz / side).alias("_z"),
    ).select("*", F.explode(offsets).alias("_o")).select(
        "city_id", "center_lon", "center_lat",
        (F.col("_x") + F.col("_o")[0]).alias("_bx"),
        (F.col("_y") + F.col("_o")[1]).alias("_by"),
        (F.col("_z") + F.col("_o")[2]).alias("_bz"),
    )
    centers = bounded_broadcast(centers)
    px, py, pz = unit_vector("lon", "lat")
    keyed = rows.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "*", F.floor(px / side).alias("_bx"), F.floor(py / side).alias("_by"), F.floor(pz / side).alias("_bz"),
    )
    joined = keyed.join(centers, ["_bx", "_by", "_bz"])
    return joined.where(
        haversine_m("center_lon", "center_lat", "lon", "lat") <= F.lit(float(radius_m))
    ).drop("_bx", "_by", "_bz", "center_lon", "center_lat")
